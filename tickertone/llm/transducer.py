"""A word-level BPE tokenizer compiled into a deterministic finite-state transducer.

A state holds the character class of the current word and its pending suffix, whose tokens still
depend on later input. A transition consumes one code point and stores the tokens it finalizes and
their count. Only a higher-priority merge can block a merge from the right, so the pending suffix is
bounded and the number of states is finite (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). There are too many states to precompute. As in a lazy regular expression
engine, each transition is compiled on first use and then cached in a lookup table.
"""

import json
import math
import re
import unicodedata
from array import array
from enum import IntEnum

import numpy as np
from tokenizers import Tokenizer, normalizers

from tickertone.llm.text_blocks import concat_ranges

START = 0
SPACE = ord(" ")

# The normalizers and pre-tokenizers that this compiler supports.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Lone surrogates never occur in text, so they serve as placeholders for special tokens. The
# byte-level alphabet has no space, so a space represents the end-of-word suffix.
_SURROGATES = range(0xD800, 0xE000)
_WORD_END = " "

# A transition is packed into one integer: target state, pool offset of its token ids, token count.
_SYMBOL_BITS = 21
_POOL_BITS = 24
_COUNT_BITS = 16
_TABLE_BITS = 21
_MAX_TRANSITIONS = 600_000


class _CharClass(IntEnum):
    """The class of a character, or of the word being read in a given state."""

    SPACE = 0
    LETTER = 1
    DIGIT = 2
    OTHER = 3
    CONTRACTION = 4


State = tuple[_CharClass, str]
_BETWEEN_WORDS: State = (_CharClass.SPACE, "")


class MergeTable:
    """The merge rules of a BPE model, applied to complete or partial words."""

    def __init__(self, model: dict):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        suffix = re.compile(re.escape(model["end_of_word_suffix"]) + "$")
        pairs = [(left, suffix.sub(_WORD_END, right)) for left, right in pairs]
        token_ranks = {left + right: rank for rank, (left, right) in enumerate(pairs)}
        if any(
            token_ranks.get(part, -1) >= rank
            for rank, pair in enumerate(pairs)
            for part in pair
        ):
            raise ValueError("A merge uses a token that only a later merge makes")
        self._ids = {
            suffix.sub(_WORD_END, token): idx for token, idx in model["vocab"].items()
        }
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._first_to_begin_with: dict[tuple[str, str], int] = {}
        for rank, (left, right) in enumerate(pairs):
            for size in range(1, len(right) + 1):
                self._first_to_begin_with.setdefault((left, right[:size]), rank)

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a complete word."""
        tokens = [*word[:-1], word[-1] + _WORD_END]
        while (next_merge := self._first_merge(tokens))[0] < math.inf:
            tokens[next_merge[1]] += tokens.pop(next_merge[1] + 1)
        return [self._ids[token] for token in tokens]

    def settle(self, prefix: str) -> tuple[list[int], str]:
        """Return the leading token ids shared by all words with `prefix`, and the pending suffix.

        Merges are applied in rank order. Whenever the last token could merge with a possible first
        token of the pending suffix, it is moved into that suffix.
        """
        *tokens, pending = prefix
        min_size = 1
        while tokens:
            rank, index = self._first_merge(tokens)
            boundary_rank = self._first_to_begin_with.get(
                (tokens[-1], pending), math.inf
            )
            for size in range(min_size, len(pending)):
                boundary_rank = min(
                    boundary_rank,
                    self._ranks.get((tokens[-1], pending[:size]), math.inf),
                )
            if boundary_rank < rank:
                min_size = len(tokens[-1])
                pending = tokens.pop() + pending
            elif rank < math.inf:
                tokens[index] += tokens.pop(index + 1)
            else:
                break
        return [self._ids[token] for token in tokens], pending

    def _first_merge(self, tokens: list[str]) -> tuple[float, int]:
        ranks = [
            self._ranks.get(pair, math.inf) for pair in zip(tokens, tokens[1:])
        ] or [math.inf]
        rank = min(ranks)
        return rank, ranks.index(rank)


def is_compilable(settings: dict) -> bool:
    """Return whether `Transducer` can exactly reproduce the tokenizer with these settings."""
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (settings["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (settings["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(model.get(option) for option in model_options)
        and len(added_tokens) <= len(_SURROGATES)
        and not any(token[option] for token in added_tokens for option in token_options)
    )


def parse_tokenizer_settings(definition: str) -> dict:
    """Parse a tokenizer's JSON definition. Raise `ValueError` if it cannot be compiled."""
    settings = json.loads(definition)
    if not is_compilable(settings):
        raise ValueError(
            "Only lower-casing, byte-level BPE with word ends can be compiled"
        )
    return settings


class Transducer:
    """A finite-state transducer for one tokenizer, with lazily compiled transitions."""

    def __init__(self, definition: str):
        settings = parse_tokenizer_settings(definition)
        self._merges = MergeTable(settings["model"])
        added_tokens = dict(zip(_SURROGATES, settings["added_tokens"]))
        self._special_ids = {
            symbol: token["id"] for symbol, token in added_tokens.items()
        }
        self._stand_ins = {
            token["content"]: chr(symbol) for symbol, token in added_tokens.items()
        }
        longest_first = sorted(self._stand_ins, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        # Character classes and case come from the tokenizer's own Unicode tables, not Python's.
        settings["model"].update(vocab={}, merges=[])
        self._stages = Tokenizer.from_str(json.dumps(settings | {"added_tokens": []}))
        self._characters: dict[int, list[tuple[_CharClass, str]]] = {}
        self._forget()

    def _forget(self) -> None:
        self._states: list[State] = [_BETWEEN_WORDS]
        self._numbers: dict[State, int] = {_BETWEEN_WORDS: START}
        self._transitions: dict[int, int] = {}
        self._pool, self._pooled = array("I"), {}
        self._table = np.full((2**_TABLE_BITS, 2), -1, np.int64)

    def trimmed(self, state_id: int) -> int:
        """Clear the transition cache if it is over its limit, and return the state's current id."""
        state = self._states[state_id]
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._forget()
        return self._number(state)

    def prepared(self, text: str) -> str:
        """Normalize a text to NFC and replace each special token with its placeholder symbol."""
        parts = self._specials.split(text)
        if not all(unicodedata.is_normalized("NFC", part) for part in parts):
            parts = map(normalizers.NFC().normalize_str, parts)
        placeholders = [
            self._stand_ins[special] for special in self._specials.findall(text)
        ]
        return "".join(
            part + placeholder for part, placeholder in zip(parts, [*placeholders, ""])
        )

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (final state, token count) for each row of `symbols`, starting from `states`."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            arcs = self._follow(states << _SYMBOL_BITS | column)
            counts += arcs & (2**_COUNT_BITS - 1)
            states = arcs >> (_POOL_BITS + _COUNT_BITS)
        return states, counts

    def emit(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids that `run` counts, in row order, and the token count per symbol."""
        arcs = np.empty(symbols.shape[::-1], np.int64)
        for step, column in enumerate(np.ascontiguousarray(symbols.T)):
            arcs[step] = self._follow(states << _SYMBOL_BITS | column)
            states = arcs[step] >> (_POOL_BITS + _COUNT_BITS)
        arcs = arcs.T.ravel()
        counts = arcs & (2**_COUNT_BITS - 1)
        starts = arcs >> _COUNT_BITS & (2**_POOL_BITS - 1)
        return np.array(self._pool, "<u4")[concat_ranges(starts, counts)], counts

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions in a direct-mapped cache, populating it on a miss."""
        slots = (keys * 0x2545F4914F6CDD1D >> (63 - _TABLE_BITS)) & (2**_TABLE_BITS - 1)
        cached_keys, arcs = self._table.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            compiled = self._transitions
            arcs[misses] = [
                compiled.get(key) or self._compile(key) for key in keys[misses].tolist()
            ]
            self._table[slots[misses]] = np.column_stack([keys[misses], arcs[misses]])
        return arcs

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, 2**_SYMBOL_BITS)
        state, emitted = self._states[state_id], []
        special_id = self._special_ids.get(symbol)
        for kind, encoded_char in self._read(symbol if special_id is None else SPACE):
            state = self._step(state, kind, encoded_char, emitted)
        ids = tuple(emitted if special_id is None else [*emitted, special_id])
        if ids not in self._pooled:
            self._pooled[ids] = len(self._pool)
            self._pool.extend(ids)
        arc = (
            self._number(state) << _POOL_BITS | self._pooled[ids]
        ) << _COUNT_BITS | len(ids)
        self._transitions[key] = arc
        return arc

    def _number(self, state: State) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _read(self, symbol: int) -> list[tuple[_CharClass, str]]:
        """Normalize a code point and return (class, byte-level encoding) for each character."""
        if symbol not in self._characters:
            normalized = self._stages.normalizer.normalize_str(chr(symbol))
            self._characters[symbol] = [
                self._classified(character) for character in normalized
            ]
        return self._characters[symbol]

    def _classified(self, character: str) -> tuple[_CharClass, str]:
        pre_tokenize = self._stages.pre_tokenizer.pre_tokenize_str
        if not (pre_tokens := pre_tokenize(character)):
            return _BETWEEN_WORDS
        for kind, example in ((_CharClass.LETTER, "a"), (_CharClass.OTHER, "!")):
            if len(pre_tokenize(example + character)) == 1:
                return kind, pre_tokens[0][0]
        return _CharClass.DIGIT, pre_tokens[0][0]

    def _step(
        self, state: State, kind: _CharClass, encoded_char: str, emitted: list[int]
    ) -> State:
        """Return the state after one normalized character, appending finalized ids to `emitted`."""
        word_kind, pending = state
        if word_kind is _CharClass.CONTRACTION:
            return self._step_in_contraction(pending, kind, encoded_char, emitted)
        if kind is not word_kind and pending:
            emitted += self._merges.encode(pending)
            pending = ""
        if kind is _CharClass.DIGIT:
            emitted += self._merges.encode(encoded_char)
        if kind in (_CharClass.SPACE, _CharClass.DIGIT):
            return _BETWEEN_WORDS
        if encoded_char == "'" and not pending:
            return _CharClass.CONTRACTION, encoded_char
        finalized_ids, suffix = self._merges.settle(pending + encoded_char)
        emitted += finalized_ids
        return kind, suffix

    def _step_in_contraction(
        self, pending: str, kind: _CharClass, encoded_char: str, emitted: list[int]
    ) -> State:
        if pending + encoded_char in _CONTRACTIONS:
            emitted += self._merges.encode(pending + encoded_char)
            return _BETWEEN_WORDS
        if encoded_char and any(
            c.startswith(pending + encoded_char) for c in _CONTRACTIONS
        ):
            return _CharClass.CONTRACTION, pending + encoded_char
        state = (_CharClass.OTHER, pending[0])
        for letter in pending[1:]:
            state = self._step(state, _CharClass.LETTER, letter, emitted)
        return self._step(state, kind, encoded_char, emitted)

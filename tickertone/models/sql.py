"""DuckDB SQL implementations of the stored token models, used by the tests' reference queries."""

# Per stored model: its preprocessing expression and its labels, highest tie-break priority first.
_MODELS = {
    "social": (
        """array_to_string([
            CASE WHEN starts_with(piece, '@') AND length(piece) > 1 THEN '@user'
                 WHEN starts_with(piece, 'http') THEN 'http' ELSE piece END
            FOR piece IN string_split({text}, ' ')], ' ')""",
        ("positive", "neutral", "negative"),
    ),
    "finance": ("{text}", ("neutral", "negative", "positive")),
}


def scoring_subquery(source: str, text_expr: str, model_name: str) -> str:
    """Build a subquery adding `model_label`, `model_tone` and exact probabilities `q_<label>`."""
    input_template, (first, second, third) = _MODELS[model_name]
    return f"""(
    WITH texts AS (SELECT *, {input_template.format(text=text_expr)} AS model_text FROM {source}),
    sums AS (
        SELECT model_text, sum(w_negative) AS s_negative, sum(w_neutral) AS s_neutral,
               sum(w_positive) AS s_positive
        FROM (SELECT model_text, lower(unnest(regexp_extract_all(model_text, '[A-Za-z]+'))) AS token
              FROM (SELECT DISTINCT model_text FROM texts))
        JOIN model_weights USING (token) WHERE model_name = '{model_name}' GROUP BY model_text),
    logits AS (
        SELECT texts.*, if(model_text IS NULL, NULL, 0) AS empty,
               coalesce(s_negative, empty) AS l_negative, coalesce(s_neutral, empty) AS l_neutral,
               coalesce(s_positive, empty) AS l_positive,
               greatest(l_negative, l_neutral, l_positive) AS top,
               exp(l_negative - top) + exp(l_neutral - top) + exp(l_positive - top) AS total
        FROM texts LEFT JOIN sums USING (model_text))
    SELECT *, CASE top WHEN l_{first} THEN '{first}' WHEN l_{second} THEN '{second}'
                       WHEN l_{third} THEN '{third}' END AS model_label,
           (model_label = 'positive')::INT - (model_label = 'negative')::INT AS model_tone,
           exp(l_negative - top) / total AS q_negative, exp(l_neutral - top) / total AS q_neutral,
           exp(l_positive - top) / total AS q_positive
    FROM logits)"""


def rounded_probability_columns(*labels: str) -> str:
    """Build the select list of rounded `p_<label>` columns for a `scoring_subquery`."""
    return ", ".join(
        f"round_even(q_{label} * 10000, 0) / 10000 AS p_{label}" for label in labels
    )

"""URL filtering by explicit rules, falling back to reputation propagated over the host graph.

Each host is seeded with trust and distrust from the fraction of its URLs that rules allow and
block. Trust propagates along links by personalised PageRank (Gyongyi et al., 2004). Distrust
propagates in reverse (Krishnan and Raj, 2006), because a host controls its outbound links but not
its inbound links. A host is blocked if its distrust meets a threshold and exceeds its trust.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from tickertone.functions.markup import anchors
from tickertone.functions.text import ascii_lower
from tickertone.operators.joins import lookup_join
from tickertone.workspace import (
    ScratchDirectory,
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
)

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict STRING, host STRING, path STRING"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ABSOLUTE_LINK_PATTERN = r"(?i)^\s*(?:https?:)?//([^/?#\s]*)([^?#]*)"
_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation.

    `min_distrust` and `tolerance` are relative to the mean host score, so they are independent of
    graph size. Iteration stops once no score can increase by more than `tolerance`.
    """

    damping: float = 0.85
    tolerance: float = 0.001
    min_distrust: float = 0.25

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                f"The damping must lie in [0, 1), and the tolerance above 0: {self}"
            )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    config: PropagationConfig = PropagationConfig(),
    public_suffixes: DataFrame | None = None,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust) for each (page_id, url, html).

    `rules` has columns (verdict, host, path). A rule matches its host and all subdomains when its
    path is a prefix of the page's path. The longest rule wins, and block rules win ties.

    Reputation propagates over hyperlinks. If `public_suffixes` (suffix) is given, e.g. `com` and
    `co.uk`, each host is also linked to its registered domain, so sibling subdomains affect its
    score. Sharing only a public suffix never links two hosts.

    A null url, or one without `://`, gets an empty host and path and is allowed. Null html has no
    links, and urls and html are never truncated. Null and duplicate ids pass through. Rules with no
    host or an unknown verdict are ignored, and a null rule path matches every path. Extra columns
    are ignored, and empty input returns no rows. Without rules there are no seeds, so every page is
    allowed.
    """
    page_urls = pages.select("page_id", *_host_and_path(col("url"), _URL_PATTERN))
    with ScratchDirectory(pages.sparkSession) as scratch:
        links = scratch.table(_cross_host_links(pages))
        all_urls = page_urls.select("host", "path").union(links.select("host", "path"))
        host_rules = scratch.table(
            _rules_by_host(all_urls.select("host").distinct(), rules)
        )
        seeds = scratch.table(
            _seed_weights(lookup_join(all_urls, host_rules, ["host"]))
        )
        edges = links.select("source", col("host").alias("target"))
        if public_suffixes is not None:
            edges = edges.union(_registered_domain_edges(seeds, public_suffixes))
        reputation = host_reputation(edges, seeds, config)
        hosts = checkpoint(reputation.join(host_rules, "host", "left"))

    scored = lookup_join(page_urls, hosts, ["host"]).fillna(0.0, ["trust", "distrust"])
    distrust = col("distrust")
    is_distrusted = (distrust >= config.min_distrust) & (distrust > col("trust"))
    verdict = coalesce("fitting.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.withColumn("fitting", _longest_matching_rule()).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def host_reputation(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute (host, trust, distrust) from edges (source, target) and seeds (host, trust, distrust).

    Each score is normalized to a mean of 1 across hosts, or is 0 if it has no seeds. Edges are
    deduplicated. A random walk restarts from the seeds at a dangling node, which is equivalent to
    dropping its mass and normalizing at the end.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        unique_edges = scratch.table(
            edges.filter("source != target").select("source", "target").distinct()
        )
        host_names = seeds.select("host").union(
            unique_edges.selectExpr("explode(array(source, target))")
        )
        hosts = scratch.table(
            host_names.distinct().withColumn("id", monotonically_increasing_id())
        )
        # Each host maps to two nodes: 2 * id for trust and 2 * id + 1 for distrust.
        weights = seeds.join(hosts, "host").selectExpr(
            "stack(2, 2 * id, double(trust), 2 * id + 1, double(distrust)) AS (node, mass)"
        )
        masses = weights.filter("mass > 0")
        if not unique_edges.isEmpty():
            transitions = scratch.table(
                _build_transitions(unique_edges, hosts, config.damping)
            )
            masses = _propagate_scores(
                masses, transitions, hosts.count(), config, scratch
            )
        host_masses = masses.selectExpr(
            "node div 2 AS id", "node % 2 = 0 AS is_trust", "mass"
        )
        return _normalize_scores(hosts.join(host_masses, "id", "left"))


def _build_transitions(edges: DataFrame, hosts: DataFrame, damping: float) -> DataFrame:
    """Build (node, next, share) transitions: forward edges for trust, reversed for distrust."""
    for endpoint in ("source", "target"):
        edges = lookup_join(edges, hosts.toDF(endpoint, f"{endpoint}_id"), [endpoint])
    node_edges = edges.selectExpr(
        """stack(2, 2 * source_id, 2 * target_id, 2 * target_id + 1, 2 * source_id + 1)
           AS (node, next)"""
    )
    with_out_degree = lookup_join(
        node_edges, node_edges.groupBy("node").count(), ["node"]
    )
    return with_out_degree.select(
        "node", "next", (damping / col("count")).alias("share")
    )


def _propagate_scores(
    seeds: DataFrame,
    transitions: DataFrame,
    n_hosts: int,
    config: PropagationConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Propagate seed mass until convergence and return the accumulated (node, mass).

    Each iteration's delta (`wave`) totals at most `damping` times the previous one, which bounds
    the remaining error. Only nodes reached by a delta take part in an iteration, and propagation
    stops at dangling nodes.
    """
    score_filters = {"trust": col("node") % 2 == 0, "distrust": col("node") % 2 == 1}
    metric_exprs = {
        f"{score_type}_{name}": F.sum(when(condition, col(name)).otherwise(0.0))
        for score_type, condition in score_filters.items()
        for name in ("mass", "wave")
    }
    residual_factor = n_hosts * config.damping / (1 - config.damping)
    agg_exprs = [F.sum(name).alias(name) for name in ("mass", "wave")]
    state = scratch.table(seeds.withColumn("wave", col("mass")))
    while True:
        # By Horner's rule, `mass` accumulates the next deltas while `wave` holds only the latest.
        frontier = state.filter("wave > 0").select(
            "node", col("wave").alias("mass"), "wave"
        )
        propagated = frontier
        for _ in range(_STEPS_PER_CHECKPOINT):
            contribs = lookup_join(
                transitions, propagated, ["node"], "inner"
            ).selectExpr("next AS node", "share * mass AS mass", "share * wave AS wave")
            propagated = (
                contribs.union(frontier.withColumn("wave", lit(0.0)))
                .groupBy("node")
                .agg(*agg_exprs)
            )
        next_state = (
            contribs.union(state.withColumn("wave", lit(0.0)))
            .groupBy("node")
            .agg(*agg_exprs)
        )
        state, metrics = observe_metrics(next_state, **metric_exprs)
        state, metrics = scratch.table(state), {
            name: value or 0.0 for name, value in metrics.get.items()
        }
        limits = {
            score_type: config.tolerance * metrics[f"{score_type}_mass"]
            for score_type in score_filters
        }
        if all(
            residual_factor * metrics[f"{score_type}_wave"] <= limits[score_type]
            for score_type in score_filters
        ):
            return state.drop("wave")


def _normalize_scores(masses: DataFrame) -> DataFrame:
    """Return (host, trust, distrust) with each score divided by its mean across all hosts."""
    score_filters = {"trust": col("is_trust"), "distrust": ~col("is_trust")}
    agg_exprs = [
        F.sum(when(score_filters[name], col("mass")).otherwise(0.0)).alias(name)
        for name in score_filters
    ]
    scores, means = checkpoint_with_metrics(
        masses.groupBy("host").agg(*agg_exprs),
        **{name: avg(name) for name in score_filters},
    )
    return scores.withColumns(
        {name: F.round(col(name) / (means[name] or 1.0), 9) for name in score_filters}
    )


def _seed_weights(urls: DataFrame) -> DataFrame:
    """Return (host, trust, distrust), the fractions of a host's URLs that rules allow and block."""
    verdicts = urls.filter("host != ''").select(
        "host", _longest_matching_rule().verdict.alias("verdict")
    )
    return verdicts.groupBy("host").agg(
        avg(col("verdict").eqNullSafe(ALLOW).cast("double")).alias("trust"),
        avg(col("verdict").eqNullSafe(BLOCK).cast("double")).alias("distrust"),
    )


def _host_and_path(url: Column, pattern: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), pattern, group) for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _cross_host_links(pages: DataFrame) -> DataFrame:
    """Extract (source, host, path) for links that point to a different host."""
    source, _ = _host_and_path(col("url"), _URL_PATTERN)
    page_anchors = pages.select(
        source.alias("source"), anchors(col("html")).alias("anchors")
    )
    hrefs = page_anchors.select("source", explode("anchors.href").alias("href"))
    links = hrefs.select("source", *_host_and_path(col("href"), _ABSOLUTE_LINK_PATTERN))
    return links.filter("source != '' AND host != '' AND host != source")


def _join_on_domain_suffix(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """Join each host to the rows whose `domain` is the host itself or a parent domain.

    Suffixes are generated only for label counts present in `domains`, however deep the host is.
    """
    (label_counts,) = domains.agg(collect_set(_n_labels("domain"))).first()
    candidates = hosts.select(
        "host", explode(lit(label_counts).cast("ARRAY<INT>")).alias("n_labels")
    )
    suffixes = candidates.filter(col("n_labels") <= _n_labels("host")).withColumn(
        "domain", expr("substring_index(host, '.', -n_labels)")
    )
    return lookup_join(suffixes, domains, ["domain"], "inner")


def _n_labels(column: str) -> Column:
    return regexp_count(column, lit(r"\.")) + 1


def _registered_domain_edges(hosts: DataFrame, public_suffixes: DataFrame) -> DataFrame:
    """Link each host to and from its registered domain (longest public suffix plus one label)."""
    suffixes = public_suffixes.select(ascii_lower(col("suffix")).alias("domain"))
    longest_suffixes = (
        _join_on_domain_suffix(hosts, suffixes)
        .groupBy("host")
        .agg(F.max("n_labels").alias("n_labels"))
    )
    host_domains = longest_suffixes.selectExpr(
        "host", "substring_index(host, '.', -1 - n_labels) AS registered"
    )
    return host_domains.selectExpr(
        "stack(2, host, registered, registered, host) AS (source, target)"
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (host, rules) for hosts with a matching rule, ordered by descending precedence."""
    domain = ascii_lower(col("host"))
    prefix = coalesce("path", lit(""))
    rule_name = concat(domain, prefix)
    rule = struct(
        length(rule_name), "verdict", rule_name.alias("rule"), prefix.alias("prefix")
    )
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    domain_rules = valid_rules.select(domain.alias("domain"), rule.alias("rule"))
    matches = _join_on_domain_suffix(hosts, domain_rules)
    return matches.groupBy("host").agg(
        sort_array(collect_set("rule"), False).alias("rules")
    )


def _longest_matching_rule() -> Column:
    return get(F.filter("rules", lambda rule: col("path").startswith(rule.prefix)), 0)

"""Allow or block pages by URL rules, using only DataFrame operations.

A rule consists of a host and a path prefix. With its labels reversed, a host is a prefix of all its
subdomains, so one prefix join over the distinct page hosts finds the rule hosts that cover each.
A second prefix join, keyed on rule host plus page path, finds the matching rules. Both sides of
both joins are sorted and range-partitioned, so there can be as many rules as pages, even for a
single host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    split,
    struct,
    when,
)

from lotflow.llm.corpus import lower_ascii
from lotflow.llm.prefix_sweep import ROWS_PER_RANGE, join_prefix_rules
from lotflow.operators.joins import lookup_join, deduplicate_by_key
from lotflow.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Cannot appear in a host or a path, so it is a safe delimiter for the composite join key.
_KEY_SEPARATOR = "?"


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase ASCII letters.

    Returns an empty string if the URL has no `://`.
    """
    return lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if there is no `://`."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def reversed_host_key(host: Column) -> Column:
    """Convert `www.example.com` to `com.example.www.`, a prefix of only its subdomains' keys."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    rows_per_stretch: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Match each page's `url` against `rules_df` (`host`, `path`, `verdict`).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule takes precedence, with ties broken by the longer host. Returns `page_id`,
    `host`, `path`, the selected `rule` (its host and path), and its `verdict`. If no rule matches,
    as for a null or empty URL, `rule` is null and `verdict` is `default`.

    URLs are never truncated. Pages with a null ID are dropped, and pages are deduplicated by ID,
    keeping the greatest URL. Rules without a host or verdict are dropped, a null path is treated
    as empty, and block overrides allow for duplicate rules. Any verdict other than allow or block
    fails the job. Other columns are ignored, and empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict is {ALLOW} or {BLOCK}")
    url = col("url").cast("string")
    valid_df = pages_df.select("page_id", "url").dropna(subset="page_id")
    deduplicated_df = deduplicate_by_key(valid_df, "page_id", struct(url))
    url_parts_df = deduplicated_df.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed_df = materialize(url_parts_df)
    unique_rules_df = materialize(_deduplicate_rules(rules_df))

    host_key = reversed_host_key(col("host"))
    page_hosts_df = (
        parsed_df.select("host")
        .distinct()
        .select(host_key, "host")
        .toDF("key", "point")
    )
    rule_hosts_df = (
        unique_rules_df.select("site", "site").toDF("key", "rule").distinct()
    )
    host_matches_df = join_prefix_rules(
        page_hosts_df, rule_hosts_df, rows_per_stretch
    ).toDF("host", "sites")

    join_key = concat_ws(_KEY_SEPARATOR, "site", "path")
    candidates_df = lookup_join(parsed_df, host_matches_df, "host", "inner").withColumn(
        "site", explode("sites")
    )
    rule_matches_df = join_prefix_rules(
        candidates_df.select(join_key, "page_id").toDF("key", "point"),
        unique_rules_df.select(join_key, "rule").toDF("key", "rule"),
        rows_per_stretch,
    )
    longest_match = element_at("stack", -1)
    best_matches_df = rule_matches_df.groupBy(col("point").alias("page_id")).agg(
        F.max(longest_match).alias("winner")
    )
    return parsed_df.join(best_matches_df, "page_id", "left").select(
        *parsed_df.columns,
        col("winner.name").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _deduplicate_rules(rules_df: DataFrame) -> DataFrame:
    """Return one row per `site` and `path`, with a `rule` struct that sorts by precedence."""
    host, verdict = col("host"), col("verdict")
    verdict_error = raise_error(concat(lit("A rule has the unknown verdict "), verdict))
    normalized_df = rules_df.dropna(subset="verdict").select(
        lower_ascii(host.cast("string")).alias("host"),
        coalesce(col("path").cast("string"), lit("")).alias("path"),
        when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK)
        .otherwise(verdict_error)
        .alias("blocks"),
    )
    rule_name = concat(host, "path")
    rule = struct(
        length(rule_name).alias("length"),
        length(host).alias("host_length"),
        rule_name.alias("name"),
        when(bool_or("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    deduplicated_df = (
        normalized_df.filter(host != "").groupBy("host", "path").agg(rule.alias("rule"))
    )
    return deduplicated_df.select(reversed_host_key(host).alias("site"), "path", "rule")

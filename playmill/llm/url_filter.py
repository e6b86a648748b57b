"""URL filtering against any number of allow and block rules, using a sort-merge range join.

Reversing a host's labels makes its parent domains prefixes, and all keys with a given prefix form
a contiguous interval in sort order. These intervals nest, so one sweep over the sorted URLs and
interval boundaries can track the open intervals on a stack. The first sweep finds the rule hosts
that match each URL, and the second finds the longest matching rule path for each of those hosts.
The join runs in Spark SQL without broadcasting URLs or rules, and a skewed host is spread over as
many range partitions as its size requires.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmill.llm.frames import store_with_row_ids

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_MAX_KEY_SUFFIX = b"\xff"
_PUSH, _VISIT, _POP = 1, 0, -1


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (host, path, verdict) rules."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    rows = rule_array.cast("array<struct<host string, path string, verdict string>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``, with ASCII letters
    lower-cased. The path continues up to ``?`` or ``#``. A rule (host, path, verdict) matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest ``rule`` (host
    plus path) takes precedence; ties prefer the longer host, then block over allow. Unmatched URLs
    get the ``default`` verdict.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Rules with
    no host or verdict are ignored, and a null rule path is treated as empty. Duplicate rows are
    preserved. Existing columns with the four output names are replaced; all others are kept.
    """
    host, path = (
        F.regexp_extract(
            F.coalesce(F.col("url").cast("string"), F.lit("")), _HOST_AND_PATH, group
        )
        for group in (1, 2)
    )
    pages = pages.drop("host", "path", "rule", "verdict")
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    probes = pages.select(
        F.struct("*").alias("row"), _host_key(F.col("host")).alias("key")
    )
    probes = probes.withColumn("visitor", F.xxhash64("row.url", F.spark_partition_id()))

    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    rules = rules.filter(
        F.col("host").rlike("^[^/]+$") & F.isnotnull("verdict")
    ).select(
        _host_key(host).alias("host_key"),
        _path_key(_host_key(host), path).alias("prefix"),
        F.struct(F.length(name), F.length(host), "verdict", name.alias("rule")).alias(
            "entry"
        ),
    )
    hosts = rules.selectExpr("host_key AS prefix", "host_key AS entry").distinct()
    paths = rules.groupBy("prefix").agg(F.max("entry").alias("entry"))

    host_matches = _match_prefix_intervals(probes, hosts).select(
        "row", "place", F.explode_outer("stack").alias("host_key")
    )
    key = F.coalesce(_path_key(F.col("host_key"), F.col("row.path")), F.lit(""))
    path_matches = _match_prefix_intervals(
        host_matches.select("row", key.alias("key"), F.col("place").alias("visitor")),
        paths,
    )
    best_match = F.max(F.try_element_at("stack", F.lit(-1))).alias("best")
    page_matches = path_matches.groupBy("visitor").agg(
        F.first("row").alias("row"), best_match
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return page_matches.select("row.*", "best.rule", verdict)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column) -> Column:
    """``org.example.www.`` for ``www.example.org``; the last dot keeps labels whole."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit("/"), path)


def _match_prefix_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each probe row (key, visitor) to the intervals (prefix, entry) that contain its key.

    Adds ``stack``, the matching entries from outermost to innermost, and a unique id, ``place``.
    """
    prefix = F.col("prefix").cast("binary")
    pushes = intervals.withColumns({"key": prefix, "step": F.lit(_PUSH)})
    pops = intervals.withColumns(
        {"key": F.concat(prefix, F.lit(_MAX_KEY_SUFFIX)), "step": F.lit(_POP)}
    )
    probes = probes.withColumns(
        {"key": F.col("key").cast("binary"), "step": F.lit(_VISIT)}
    )
    events = probes.unionByName(pushes.union(pops), allowMissingColumns=True)
    events = events.orderBy("key", F.desc("step"), "visitor")
    events = store_with_row_ids(
        events.withColumn("range", F.spark_partition_id()), "place"
    )

    # Replay pushes for intervals left open by earlier partitions so each is swept independently.
    first = F.min("range").alias("first")
    last = F.max("range").alias("last")
    spans = events.filter(F.col("step") != _VISIT).groupBy("prefix")
    spans = spans.agg(
        F.first("entry").alias("entry"), F.min("place").alias("place"), first, last
    )
    later_partitions = F.explode(F.sequence(F.col("first") + 1, "last")).alias("range")
    replayed_pushes = spans.filter("first < last").select(
        "entry", "place", later_partitions, F.lit(_PUSH).alias("step")
    )
    events = events.unionByName(replayed_pushes, allowMissingColumns=True)

    window_spec = Window.partitionBy("range").orderBy("place")
    window_spec = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    height = F.sum("step").over(window_spec).cast("int").alias("height")
    max_height = (
        events.filter(F.col("step") != _VISIT)
        .select(height)
        .agg(F.max("height"))
        .first()[0]
    )
    push_level = F.when(F.col("step") == _PUSH, F.col("height"))
    levels = [
        F.last(F.when(push_level == level, F.col("entry")), ignorenulls=True).over(
            window_spec
        )
        for level in range(1, (max_height or 1) + 1)
    ]
    with_stack = events.select("*", height).withColumn(
        "stack", F.slice(F.array(*levels), 1, "height")
    )
    return with_stack.filter(F.col("step") == _VISIT)

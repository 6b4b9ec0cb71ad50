"""Incremental secret scanning over all file versions, scanning each distinct content only once per rule.

A *blob* is file content identified by its SHA-256. A *rule version* is a hash of a rule's definition. The ledger
records which rule versions have scanned each blob, along with their findings. A run scans only the (blob, rule version)
pairs missing from the ledger, then joins the findings back to every path that references the blob. Everything is
implemented in Spark SQL, so no Python runs on the executors.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    expr,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.operators.layout import is_broadcastable
from tillstar.operators.lookups import lookup
from tillstar.sources.filesystem import path_exists
from tillstar.sources.inputs import create_literal_df
from tillstar.sources.scratch import materialize

#: Each ledger row records a scan together with its findings, so a partial write still leaves the ledger consistent.
#: Only offsets are stored, never the secrets themselves.
_FINDINGS_TYPE = "array<struct<start: bigint, end: bigint, rule_version: string>>"
_LEDGER_SCHEMA = f"blob string, rule_versions array<string>, findings {_FINDINGS_TYPE}"
#: The Bloom filter of pending blobs uses one 64-bit word per few blobs, capped at a size that can be broadcast.
_BLOBS_PER_WORD = 4
_MAX_FILTER_WORDS = 2**22
_BITS_PER_BLOB = 5


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of the Java regex ``pattern``.

    The pattern must not match the empty string. A match is reported only if its ``secret_group`` has at least
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        definition = f"{self.secret_group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Rules for credentials with a recognizable format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{11,31}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def scan_for_secrets(
    versions_df: DataFrame,
    path_cols: Sequence[str],
    ledger_dir: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally scan the ``text`` column of ``versions_df``, update the ledger, and return each row's findings.

    ``path_cols`` are the columns that locate a file version, such as repository, commit and file. The result contains
    those columns, then ``blob``, then ``findings``. Each finding has a ``kind`` and ``start`` and ``end`` offsets in
    code points (end exclusive). Findings are sorted by start offset, then by position in ``rules``. Findings from other
    rule versions remain in the ledger but are not returned.

    Null text is treated as the empty blob, which has no findings, and long texts are never truncated. Every input row
    produces one output row, including duplicates and rows with null path values. Empty input produces empty output.
    A path column named ``blob`` or ``findings`` is prefixed with ``path_``. All other columns are ignored.
    """
    spark = versions_df.sparkSession
    text = coalesce("text", lit(""))
    hashed_df = versions_df.select(
        struct(*path_cols).alias("path"),
        sha2(text, 256).alias("blob"),
        text.alias("text"),
    )
    paths_df = materialize(hashed_df.drop("text"))

    pending_df = materialize(
        find_pending_scans(paths_df, read_ledger(spark, ledger_dir), rules)
    )
    if not pending_df.isEmpty():
        scanned_df = _scan(
            _with_texts(
                pending_df, hashed_df.drop("path"), path_exists(spark, ledger_dir)
            ),
            rules,
        )
        scanned_df.write.mode("append").parquet(ledger_dir)

    findings_df = lookup(
        paths_df,
        _get_current_findings(read_ledger(spark, ledger_dir), rules),
        "blob",
        row_id="path",
    )
    renames = {
        name: f"path_{name}"
        for name in path_cols
        if name.lower() in ("blob", "findings")
    }
    path_exprs = (
        col("path")[name].alias(renames.get(name, name)) for name in path_cols
    )
    return findings_df.select(
        *path_exprs, "blob", coalesce("findings", array()).alias("findings")
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per blob scan, with the ``rule_versions`` applied and their ``findings``."""
    if not path_exists(spark, ledger_dir):
        return create_literal_df(spark, [], _LEDGER_SCHEMA).limit(0)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_dir)


def find_pending_scans(
    blobs_df: DataFrame, ledger_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each ``blob`` not yet scanned by all ``rules``, with the missing versions in ``rule_versions``."""
    scanned_df = ledger_df.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    missing_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    joined_df = blobs_df.select("blob").distinct().join(scanned_df, "blob", "left")
    return joined_df.select("blob", missing_versions.alias("rule_versions")).filter(
        size("rule_versions") > 0
    )


def _with_texts(
    pending_df: DataFrame, contents_df: DataFrame, ledger_exists: bool
) -> DataFrame:
    """Join each pending blob to its text, dropping duplicates and already scanned texts before the shuffle."""
    if is_broadcastable(pending_df):
        return contents_df.join(broadcast(pending_df), "blob").dropDuplicates(["blob"])
    candidates_df = (
        bloom_filter_by_blob(contents_df, pending_df) if ledger_exists else contents_df
    )
    return candidates_df.dropDuplicates(["blob"]).join(pending_df, "blob")


def bloom_filter_by_blob(df: DataFrame, blobs_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``blob`` is in ``blobs_df``, plus a few false positives, without shuffling ``df``.

    Uses a blocked Bloom filter stored as a table of words, where each blob sets a few bits of a single word (Putze,
    Sanders and Singler, 2007).
    """
    word_idx = pmod(
        xxhash64("blob"),
        min(blobs_df.count() // _BLOBS_PER_WORD + 1, _MAX_FILTER_WORDS),
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, hash(blob, {salt}) & 63)" for salt in range(_BITS_PER_BLOB)
        )
    )
    bloom_df = blobs_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_df),
        (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def _scan(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    # Spark has no function that returns all match offsets, so compute them as a running sum of gap and match lengths.
    matches_df = blobs_df.select(
        "blob",
        "rule_versions",
        inline_outer(concat(*map(_matches, dict.fromkeys(rules)))),
    )
    window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = matches_df.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window)
    )
    finding = struct((col("end") - col("length")).alias("start"), "end", "rule_version")
    findings = collect_list(when(col("counts"), finding))
    return offsets_df.groupBy("blob", "rule_versions").agg(findings.alias("findings"))


def _matches(rule: Rule) -> Column:
    """Return the matches of ``rule`` if it is pending for the blob, each with its length and preceding gap length."""
    pattern = lit(rule.pattern)
    zipped = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.secret_group).alias("secret"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    match_structs = transform(
        F.filter(zipped, lambda part: part["match"].isNotNull()), build_match_struct
    )
    should_extract = array_contains("rule_versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(should_extract, match_structs).otherwise(array())


def _get_current_findings(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the findings of ``rules`` for each blob that has any, deduplicating scans recorded more than once."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    current_df = (
        ledger_df.select("blob", inline("findings"))
        .withColumn("rule", rule_position)
        .filter("rule > 0")
    )
    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))

    def format_finding(finding: Column) -> Column:
        kind = element_at(lit([rule.kind for rule in rules]), finding["rule"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    return current_df.groupBy("blob").agg(
        transform(sorted_findings, format_finding).alias("findings")
    )

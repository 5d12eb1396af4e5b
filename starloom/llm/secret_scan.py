"""Incremental secret scanning over every version of every file, using only built-in Spark expressions.

A *blob* is a distinct text, identified by its SHA-256. The ledger records which rule versions have been applied to each
blob, and their findings. A scan evaluates only the (blob, rule version) pairs missing from the ledger, then joins the
findings back to every row containing the blob. A new snapshot therefore scans only its new texts, and editing a rule
reruns only that rule. The ledger stores offsets, never the secret values.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import let, unique_column_name, text_as_utf8
from starloom.llm.sieve import split_by_key_filter, prefilter_by_keys
from starloom.llm.steps import append_parquet, store
from starloom.operators.joins import prepare_for_skew_join
from starloom.sources.files import FileSystem
from starloom.sources.scratch import create_scratch_folder

_FINDINGS_SCHEMA = "array<struct<rule: string, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_SCHEMA}"
_SECRETS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex rule that reports capture ``group`` as a secret if it has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. The pattern must not match the empty string, and the group must end where
    the match ends; use a lookahead for trailing context. ``keyword`` is a substring of every match, used as a prefilter
    to skip the regex for most blobs. A finding spans the group, or with ``whole_match`` the entire match, including
    for example the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keyword: str = ""
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        """Return the spans that this rule finds in ``text``.

        Spark does not report match offsets, so they are computed as prefix sums of the match and gap lengths.
        """
        pattern = F.lit(self.pattern)

        def compute_spans(secrets: Column) -> Column:
            gaps = F.slice(F.split(text, pattern), 1, F.size(secrets))
            matches = F.regexp_extract_all(text, pattern, 0)
            spans = F.zip_with(
                matches if self.whole_match else secrets,
                _prefix_sums(
                    F.zip_with(
                        gaps,
                        matches,
                        lambda gap, match: F.length(gap) + F.length(match),
                    )
                ),
                lambda span_text, end: F.struct(
                    F.lit(self.version), end - F.length(span_text), end
                ),
            ).cast(_FINDINGS_SCHEMA)
            valid_spans = F.filter(
                spans,
                lambda _, index: F.length(F.get(secrets, index)) >= self.min_length,
            )
            return F.when(F.size(secrets) > 0, valid_spans)

        rule_findings = let(
            F.regexp_extract_all(text, pattern, self.group), compute_spans
        )
        return (
            F.when(text.contains(self.keyword), rule_findings)
            if self.keyword
            else rule_findings
        )


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan. Appending one sum at a time would be quadratic."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return let(
        numbers,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr)))), arr, scan_step
        ),
    )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", keyword="AKIA"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)(?=-----END)",
        1,
        16,
        "PRIVATE",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", keyword="_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", keyword="xox"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", keyword=".eyJ"
    ),
    SecretRule("bearer", r"\bBearer\x20+([A-Za-z0-9+/_.~=-]+)", 1, 20, "Bearer"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, keyword="://"),
)


class SecretLedger:
    """An append-only Parquet table of scan results at ``path``. Without a path it lasts as long as the application.

    Each row is self-contained, so interrupted or concurrent scans leave the ledger consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    ):
        self._spark = spark
        self._path = path or create_scratch_folder(spark, "ledger").path
        self._rules = tuple(dict.fromkeys(rules))
        self._versions = F.lit([rule.version for rule in self._rules])

    def entries(self) -> DataFrame:
        """Return one row per blob and scan: ``blob``, the ``rules`` that were applied, and their ``findings``."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            *([self._path] if self._is_written() else [])
        )

    def update(self, df: DataFrame) -> None:
        """Scan each distinct ``text`` with the rules not yet applied to it, deduplicating map-side before the shuffle.

        Only hashes are compared with the ledger, so almost all previously scanned texts avoid the shuffle.
        On the first scan, when every text is new, texts without duplicates likewise avoid it.
        """
        blobs_df = df.select(
            _content_hash().alias("blob"), text_as_utf8().alias("text")
        )
        if self._is_written():
            with store(
                self._missing_rules(blobs_df.select("blob").distinct())
            ) as pending_df:
                self._record(
                    prefilter_by_keys(blobs_df, pending_df, "blob")
                    .dropDuplicates(["blob"])
                    .join(pending_df, "blob")
                )
        else:
            with store(
                blobs_df.groupBy("blob").count().filter("count > 1")
            ) as duplicate_keys_df:
                candidates_df, unique_df = split_by_key_filter(
                    blobs_df, duplicate_keys_df, "blob"
                )
                self._record(
                    unique_df.union(candidates_df.dropDuplicates(["blob"])).withColumn(
                        "rules", self._versions
                    )
                )

    def _is_written(self) -> bool:
        fs = FileSystem(self._spark, self._path)
        return fs.exists(self._path) and fs.total_bytes(self._path) > 0

    def _missing_rules(self, blobs_df: DataFrame) -> DataFrame:
        applied_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("met"))
        )
        missing = F.array_except(self._versions, F.coalesce("met", F.array()))
        return (
            blobs_df.join(applied_df, "blob", "left")
            .select("blob", missing.alias("rules"))
            .filter("size(rules) > 0")
        )

    def _record(self, pending_df: DataFrame) -> None:
        """Apply the pending ``rules`` of each ``blob`` to its ``text`` and append the results to the ledger."""
        rule_findings = [
            F.when(
                F.array_contains("rules", rule.version), rule.findings(F.col("text"))
            )
            for rule in self._rules
        ]
        findings = F.flatten(F.array_compact(F.array(*rule_findings)))
        append_parquet(
            pending_df.select("blob", "rules", findings.alias("findings")), self._path
        )

    def scan(self, df: DataFrame, output_col: str = "secrets") -> DataFrame:
        """Add a column with the ``kind, start, end`` of each secret in ``text``, sorted by start and then rule order.

        Offsets are zero-based code points, and ends are exclusive. A null or empty text has no secrets. Duplicate rows
        and all other columns, such as a path and a revision, are preserved; an existing ``output_col`` is replaced.
        """
        self.update(df)
        return self._with_secrets(df, output_col)

    def redact(self, df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each contiguous run of secret characters in ``text`` with ``mask``, keeping all rows and columns.

        Null texts stay null. Almost all texts without secrets bypass the join with the findings.
        """
        self.update(df)
        join_key = unique_column_name(df, "blob")
        secrets_col = unique_column_name(df, "secrets")
        parts = split_by_key_filter(
            df.withColumn(join_key, _content_hash()),
            self._leaks().select(F.col("blob").alias(join_key)),
            join_key,
        )
        candidates_df, clean_df = (part.drop(join_key) for part in parts)
        masked = F.when(
            F.size(secrets_col) > 0,
            _mask_secrets(text_as_utf8(), F.col(secrets_col), mask),
        ).otherwise(F.col("text"))
        return clean_df.union(
            self._with_secrets(candidates_df, secrets_col)
            .withColumn("text", masked)
            .drop(secrets_col)
        )

    def _with_secrets(self, df: DataFrame, output_col: str) -> DataFrame:
        join_key = unique_column_name(df, "blob")
        findings_col = unique_column_name(df, "found")
        findings_df = prepare_for_skew_join(
            self._secrets_by_blob().toDF(join_key, findings_col), join_key
        )
        joined_df = df.withColumn(join_key, _content_hash()).join(
            findings_df, join_key, "left"
        )
        return joined_df.withColumn(
            output_col, F.coalesce(findings_col, F.array().cast(_SECRETS_SCHEMA))
        ).drop(join_key, findings_col)

    def _leaks(self) -> DataFrame:
        return self.entries().filter("size(findings) > 0")

    def _secrets_by_blob(self) -> DataFrame:
        """Return each blob's findings for the current rule versions, ignoring those of other versions."""
        kinds = F.lit([rule.kind for rule in self._rules])
        ranked = F.transform(
            F.flatten(F.collect_list("findings")),
            lambda finding: F.struct(
                finding.start.alias("start"),
                F.array_position(self._versions, finding.rule)
                .cast("int")
                .alias("rank"),
                finding.end.alias("end"),
            ),
        )
        secrets = F.transform(
            let(
                F.sort_array(F.filter(ranked, lambda finding: finding.rank > 0)),
                _deduplicate_sorted,
            ),
            lambda finding: F.struct(
                F.element_at(kinds, finding.rank), finding.start, finding.end
            ),
        )
        return self._leaks().groupBy("blob").agg(secrets.cast(_SECRETS_SCHEMA))


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_as_utf8(), 256))


def _deduplicate_sorted(ordered: Column) -> Column:
    """Deduplicate a sorted array. Avoids ``array_distinct``, which would compare all pairs of structs."""
    return F.filter(
        ordered, lambda value, index: ~value.eqNullSafe(F.get(ordered, index - 1))
    )


def _mask_secrets(text: Column, secrets: Column, mask: str) -> Column:
    """Replace secret spans with ``mask``, merging overlapping and adjacent spans.

    With starts and ends sorted independently, text is unmasked wherever an end precedes the next start.
    """

    def apply_mask(utf32_bytes: Column) -> Column:
        ends = F.array_prepend(F.sort_array(secrets["end"]), 0)
        starts = F.array_append(
            secrets["start"], (F.length(utf32_bytes) / 4).cast("bigint")
        )
        gaps = F.zip_with(
            ends,
            starts,
            lambda end, start: F.struct(end.alias("low"), start.alias("high")),
        )
        unmasked = F.filter(
            gaps,
            lambda gap, index: (gap.low < gap.high)
            | (index == 0)
            | (index == F.size(secrets)),
        )
        bom = F.lit(codecs.BOM_UTF32_BE)
        parts = F.transform(
            unmasked,
            lambda gap: F.substring(
                utf32_bytes, 4 * gap.low + 1, 4 * (gap.high - gap.low)
            ),
        )
        return F.array_join(
            F.transform(parts, lambda part: F.decode(F.concat(bom, part), "UTF-32")),
            mask,
        )

    # UTF-32 is fixed-width, so slicing at an offset does not require a scan from the start of the text.
    return let(F.encode(text, "UTF-32"), apply_mask)

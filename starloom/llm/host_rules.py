"""Quality rules that judge whole hosts as well as documents, in built-in expressions only.

A host whose documents mostly fail the rules is probably a farm, and its other documents go too. Its failure rate is
first shrunk towards a beta prior that is fitted to all hosts, so that two bad pages do not condemn a small site.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import let, text_as_utf8
from starloom.llm.shrinkage import fit_prior, moment_aggregates, posterior_mean
from starloom.llm.steps import store
from starloom.operators.joins import skew_join

WINDOW_WORDS = 5
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# When a document fails, as conditions on its measures.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
DEFAULT_RULES = BASE_RULES | {
    "symbol_heavy": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts. Words lie between ASCII white space, and lines between line feeds.

    - ``n_words``, and ``word_chars``, the code points in them
    - ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_lines`` that hold a word, and ``n_dup_lines``, those of them that equal an earlier one
    - ``n_repeat_words``: words in a window of five that occurs twice or more, the first time included
    """

    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(parts["text"], F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def split(whole: Column) -> Column:
        words = F.regexp_extract_all(whole, F.lit(_WORD_PATTERN), 0)
        lines = F.filter(
            F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
        )
        return let(
            F.struct(whole.alias("text"), words.alias("words"), lines.alias("lines")),
            count,
        )

    return let(text, split)


def _count_repeated_words(words: Column) -> Column:
    """If the hashes of the windows all differ, so do the windows. Otherwise the windows themselves are sorted."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(WINDOW_WORDS)]

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            return entry["text"].isin(
                F.get(ordered, index - 1)["text"], F.get(ordered, index + 1)["text"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        gains = F.transform(
            found,
            lambda start, index: F.least(
                F.lit(WINDOW_WORDS), start - F.get(found, index - 1)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    hashes = F.transform(starts, lambda start: F.xxhash64(*window(start)))
    entries = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("text"), at.alias("start")
        ),
    )
    all_differ = F.size(F.array_distinct(hashes)) == F.size(words) - WINDOW_WORDS + 1
    return F.when(all_differ, 0).otherwise(
        let(let(F.sort_array(entries), repeated_starts), covered)
    )


@dataclass(frozen=True)
class HostRules:
    """A host fails if the shrunk share of its documents that fail any of the ``rules`` is above ``max_failure_rate``.

    Every row is a document, whether or not its id is null or repeated. A null text has no words. A document without a
    host is judged alone. Columns other than ``doc_id``, ``text`` and the host are ignored.
    """

    rules: Mapping[str, str] = field(default_factory=DEFAULT_RULES.copy)
    max_failure_rate: float = 0.5

    def judge(self, docs: DataFrame, host: Column) -> tuple[DataFrame, DataFrame]:
        """The verdicts on documents and on hosts. The texts are read once and never shuffled.

        Per document: ``doc_id``, ``host``, the :func:`text_measures`, the ``failed_rules``, ``host_failure_rate``,
        ``host_failed`` and ``kept``, which holds if neither it nor its host failed.
        Per host: ``host``, ``n_documents``, ``failures`` by rule, ``host_failure_rate`` and ``host_failed``.
        """
        measured = docs.select(
            "doc_id",
            host.alias("host"),
            F.inline(F.array(compute_text_metrics(text_as_utf8()))),
        )
        names = F.array(
            *(F.when(F.expr(condition), name) for name, condition in self.rules.items())
        )
        documents = store(
            measured.withColumn("failed_rules", F.array_compact(names))
        ).rows
        hosts = self._hosts(documents)
        judged = skew_join(documents, hosts, "host").fillna(False, "host_failed")
        kept = F.expr("size(failed_rules) = 0 AND NOT host_failed AS kept")
        return (
            judged.select(*documents.columns, "host_failure_rate", "host_failed", kept),
            hosts,
        )

    def _hosts(self, documents: DataFrame) -> DataFrame:
        by_rule = F.array(
            *(F.count_if(F.array_contains("failed_rules", name)) for name in self.rules)
        )
        failures = F.map_from_arrays(F.lit(list(self.rules)), by_rule).alias("failures")
        failed = (F.size("failed_rules") > 0).cast("double")
        counts = store(
            documents.filter("host IS NOT NULL")
            .groupBy("host")
            .agg(failures, *moment_aggregates(failed))
        ).rows
        rate = posterior_mean(F.col("total"), F.col("n"), *fit_prior(counts))
        return counts.select(
            "host",
            F.col("n").alias("n_documents"),
            "failures",
            rate.alias("host_failure_rate"),
            (rate > self.max_failure_rate).alias("host_failed"),
        )

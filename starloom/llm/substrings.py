"""Exact substring deduplication using log-structured suffix arrays (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array, which is merge-joined with the existing levels and added as a new level.
Levels of similar size are compacted, so both the number of levels and the rewrites per suffix are logarithmic.

The arrays are sparse and sorted by suffix head (see :mod:`starloom.llm.suffix_arrays` for terminology). They find
every match at a fraction of the text's size, whereas a full suffix array takes eight times that size. Each level is a
bucketed, sorted table with one row per head, so joins and compactions have no shuffles or hot keys. Only suffixes with
equal heads (a *tie group*) have their surrounding text fetched and sorted further.
"""

from __future__ import annotations

import json
import uuid
from contextlib import ExitStack
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import deduplicate_by_doc_id, text_as_binary
from starloom.llm.sieve import prefilter_by_keys
from starloom.llm.steps import (
    ScratchTable,
    append_parquet,
    read_bucketed,
    store,
    store_bucketed,
    write_bucketed,
)
from starloom.llm.suffix_arrays import SuffixSampler, cut_spans
from starloom.operators.joins import skew_join
from starloom.operators.unions import union_all
from starloom.sources.files import FileSystem

_SUFFIXES_SCHEMA = (
    "head binary, id bigint, start bigint, lead int, size int, periodic bigint"
)
_LOCATION_TYPE = (
    "struct<id: bigint, start: bigint, lead: int, size: int, periodic: bigint>"
)
_LEVEL_SCHEMA = f"head binary, place {_LOCATION_TYPE}"
_TIES_SCHEMA = f"tie bigint, place {_LOCATION_TYPE}"
_REMOVAL_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_LOCATION_EXPR = "struct(id, start, lead, size, periodic)"
_DIGEST_EXPR = "substring(unhex(sha2(stretch, 256)), 1, 16) AS digest"
_LEVEL_RATIO = 1.5
_SPLIT_FANOUT = 8


@dataclass(frozen=True)
class _SavedTable:
    """A DataFrame backed by a subfolder of a saved index."""

    rows: DataFrame
    name: str


@dataclass(frozen=True)
class _Level:
    table: ScratchTable | _SavedTable
    size: int


class SuffixIndex:
    """Finds substrings of ``length`` bytes that occur at two or more positions across the added batches.

    Each level is sorted by the first ``depth`` bytes of its suffixes and stored in ``buckets`` files (by default, the
    number of shuffle partitions). Tie groups with more than ``crowd`` distinct segments are split. These three options
    do not affect results. The index is stored in scratch folders, which are deleted when its ``with`` block exits.
    To persist it across runs, see :meth:`open` and :meth:`save`.
    """

    def __init__(
        self,
        length: int = 400,
        depth: int = 48,
        buckets: int | None = None,
        crowd: int = 2048,
    ):
        self._sampling = SuffixSampler(length, min(depth, length))
        self._buckets = buckets
        self._crowd = crowd
        self._levels: list[_Level] = []
        self._texts: list[DataFrame] = []
        self._ties: list[ScratchTable | _SavedTable] = []
        self._path: str | None = None

    @classmethod
    def open(cls, path: str, indexed_docs: DataFrame, **options) -> SuffixIndex:
        """Load the latest index saved at ``path``, or create an empty one.

        ``indexed_docs`` holds the documents of all batches indexed so far. A saved index keeps its original length,
        depth and buckets; conflicting options raise ``ValueError``.
        """
        spark = indexed_docs.sparkSession
        fs = FileSystem(spark, path)
        path = fs.qualified(path)
        latest = max(
            (name for name in fs.children(path) if name.startswith("batches-")),
            default=None,
        )
        manifest = (
            json.loads(fs.read_text(f"{path}/{latest}"))
            if latest
            else {"options": {}, "levels": [], "ties": []}
        )
        if any(
            options.get(name, value) != value
            for name, value in manifest["options"].items()
        ):
            raise ValueError(
                f"The index at {path} was built with {manifest['options']}."
            )
        index = cls(**options | manifest["options"])
        index._path, index._texts = path, [_texts(indexed_docs)]
        index._ties = [
            _SavedTable(spark.read.schema(_TIES_SCHEMA).parquet(f"{path}/{name}"), name)
            for name in manifest["ties"]
        ]
        for name, size in manifest["levels"]:
            df = read_bucketed(
                spark, f"{path}/{name}", _LEVEL_SCHEMA, "head", index._buckets
            )
            index._levels.append(_Level(_SavedTable(df, name), size))
        return index

    def save(self) -> None:
        """Write any unsaved levels and tie tables, then commit a manifest that lists all of the index's tables.

        A run that fails before the commit leaves the index unchanged. Concurrent writers are not supported. Folders
        that the latest manifest does not reference are obsolete, but are not deleted.
        """
        if self._path is None:
            raise ValueError(
                "Only an index that comes from SuffixIndex.open can be saved."
            )
        if all(isinstance(table, _SavedTable) for table in self._ties):
            return
        levels = list(map(self._saved_level, self._levels))
        ties = list(map(self._saved_ties, self._ties))
        manifest = {
            "options": asdict(self._sampling) | {"buckets": self._buckets},
            "levels": [(level.table.name, level.size) for level in levels],
            "ties": [table.name for table in ties],
        }
        fs = FileSystem(ties[0].rows.sparkSession, self._path)
        fs.create_text(
            f"{self._path}/batches-{len(ties):010d}.json", json.dumps(manifest)
        )
        _remove_scratch_tables(*self._ties, *(level.table for level in self._levels))
        self._levels, self._ties = levels, ties

    def _saved_level(self, level: _Level) -> _Level:
        if isinstance(level.table, _SavedTable):
            return level
        name = f"level-{uuid.uuid4().hex}"
        df = write_bucketed(
            level.table.rows.select("head", "place"),
            f"{self._path}/{name}",
            "head",
            self._buckets,
        )
        return _Level(_SavedTable(df, name), level.size)

    def _saved_ties(self, table: ScratchTable | _SavedTable) -> _SavedTable:
        if isinstance(table, _SavedTable):
            return table
        name = f"ties-{uuid.uuid4().hex}"
        append_parquet(table.rows, f"{self._path}/{name}")
        return _SavedTable(
            table.rows.sparkSession.read.schema(_TIES_SCHEMA).parquet(
                f"{self._path}/{name}"
            ),
            name,
        )

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_) -> None:
        _remove_scratch_tables(*self._ties, *(level.table for level in self._levels))

    @property
    def batches(self) -> int:
        return len(self._ties)

    @property
    def level_sizes(self) -> list[int]:
        return [level.size for level in self._levels]

    def add(self, batch: DataFrame) -> None:
        """Index documents whose ids are non-null, unique and new. They must stay readable while the index is in use."""
        self._merge_levels()
        texts = _texts(batch)
        with store(
            texts.mapInArrow(self._sampling.suffixes, _SUFFIXES_SCHEMA)
        ) as suffixes:
            is_tied = F.expr("count(*) > 1 OR max(periodic) > 0 AS tied")
            new_level = self._level(
                suffixes.groupBy("head").agg(
                    F.expr(f"min({_LOCATION_EXPR}) AS place"), is_tied
                )
            )
            heads = new_level.table.rows
            locations = suffixes.selectExpr(
                "xxhash64(head) AS tie", f"{_LOCATION_EXPR} AS place"
            )
            batch_ties = skew_join(
                locations,
                heads.filter("tied").selectExpr("xxhash64(head) AS tie"),
                "tie",
                "left_semi",
            )
            matches = [_merge_join(new_level, level, "inner") for level in self._levels]
            level_ties = [
                df.selectExpr(
                    "xxhash64(head) AS tie", "explode(array(new, old)) AS place"
                )
                for df in matches
            ]
            self._ties.append(store(union_all([batch_ties, *level_ties])))
        self._levels.append(new_level)
        self._texts.append(texts)

    def repeats(self, since: int = 0) -> DataFrame:
        """Return possibly overlapping byte ranges ``doc_id, start, end`` that exactly cover the repeated substrings.

        ``since`` is a zero-based batch index that limits the work to heads with ties in that batch or later. The result
        then includes every repeat those batches introduced, in old and new documents, and few other texts are shuffled.
        """
        ties = union_all([table.rows for table in self._ties])
        texts = union_all(self._texts)
        if since:
            recent_ties = union_all([table.rows for table in self._ties[since:]])
            ties = skew_join(
                ties, recent_ties.select("tie").distinct(), "tie", "left_semi"
            )
            texts = prefilter_by_keys(texts, ties.select("place.id"), "id")
        periodic_spans = (
            ties.select("place.*")
            .filter("periodic > 0")
            .selectExpr("id", "start", "start + periodic")
        )
        with ExitStack() as stack:
            segments = self._uncrowded(
                stack.enter_context(store(_stretches(texts, ties))), stack
            )
            distinct_segments = segments.groupBy(
                "tie", "digest", "lead", "stretch"
            ).agg(F.count("*").alias("copies"))
            by_tie = distinct_segments.repartition("tie").sortWithinPartitions("tie")
            spans = by_tie.mapInArrow(
                self._sampling.repeated_parts,
                "digest binary, first bigint, last bigint",
            )
            doc_spans = skew_join(segments, spans, "digest", "inner").selectExpr(
                "id", "start + first", "start + last"
            )
            return store(
                doc_spans.union(periodic_spans).toDF("doc_id", "start", "end")
            ).rows

    def _level(self, df: DataFrame) -> _Level:
        self._buckets = self._buckets or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        table = store_bucketed(df, "head", self._buckets)
        return _Level(table, table.rows.count())

    def _merge_levels(self) -> None:
        """Compact levels of similar size. Deferred until the next batch is added, so the last batch avoids the cost."""
        while (
            len(self._levels) > 1
            and self._levels[-2].size <= _LEVEL_RATIO * self._levels[-1].size
        ):
            older, newer = self._levels[-2:]
            merged = _merge_join(newer, older, "full").selectExpr(
                "head", "coalesce(old, new) AS place"
            )
            self._levels[-2:] = [self._level(merged)]
            _remove_scratch_tables(older.table, newer.table)

    def _uncrowded(self, segments: DataFrame, stack: ExitStack) -> DataFrame:
        """Split skewed tie groups until each has at most ``crowd`` distinct segments, preserving all windows."""
        completed, band_width = [], 1
        while band_width < self._sampling.choices:
            band_width *= _SPLIT_FANOUT
        while band_width := band_width // _SPLIT_FANOUT:
            distinct_counts = segments.groupBy("tie").agg(
                F.count_distinct("digest").alias("variety")
            )
            hot_keys = stack.enter_context(
                store(
                    distinct_counts.filter(F.col("variety") > self._crowd).select("tie")
                )
            )
            if hot_keys.isEmpty():
                break
            completed.append(skew_join(segments, hot_keys, "tie", "left_anti"))
            split = _split_by_band(
                skew_join(segments, hot_keys, "tie", "left_semi"),
                self._sampling.length,
                band_width,
            )
            segments = stack.enter_context(store(split))
        return union_all([*completed, segments])


def _remove_scratch_tables(*tables: ScratchTable | _SavedTable) -> None:
    for table in tables:
        if isinstance(table, ScratchTable):
            table.folder.remove()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("id"), text_as_binary().alias("text")
    )


def _stretches(texts: DataFrame, ties: DataFrame) -> DataFrame:
    ties_by_doc = ties.groupBy("place.id").agg(
        F.collect_set(F.struct("tie", "place")).alias("wanted")
    )
    segment_expr = "substring(text, INT(w.place.start) + 1, w.place.size) AS stretch"
    fields = f"w.tie, w.place.start AS start, w.place.lead AS lead, {segment_expr}"
    joined = texts.join(ties_by_doc, "id")
    return joined.selectExpr(
        "id", f"inline(transform(wanted, w -> struct({fields})))"
    ).selectExpr("*", _DIGEST_EXPR)


def _merge_join(newer: _Level, older: _Level, how: str) -> DataFrame:
    new = newer.table.rows.selectExpr("head", "place AS new")
    old = older.table.rows.selectExpr("head", "place AS old")
    return new.hint("merge").join(old, "head", how)


def _split_by_band(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments so that each holds only windows whose suffix falls in the same band of ``width`` offsets.

    All windows in a band share the ``length - width + 1`` bytes around the suffix, so those bytes can be hashed into
    the tie key. With a width of one, each tie group is a single distinct string.
    """
    min_lead = f"lead - (length(stretch) - {length})"
    return (
        segments.selectExpr(
            "*",
            f"explode(sequence(INT(({min_lead}) DIV {width}) * {width}, lead, {width})) AS floor",
        )
        .selectExpr(
            "*",
            f"least(lead, floor + {width - 1}) AS top",
            f"greatest({min_lead}, floor) AS bottom",
        )
        .selectExpr(
            "id",
            f"xxhash64(tie, floor, substring(stretch, lead - floor + 1, {length - width + 1})) AS tie",
            "start + lead - top AS start",
            "top AS lead",
            f"substring(stretch, lead - top + 1, {length} + top - bottom) AS stretch",
        )
        .selectExpr("*", _DIGEST_EXPR)
    )


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, batches: int = 4, **index_options
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once, within or across documents.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Indexing is
    split into ``batches`` parts to bound shuffle size. The result has ``doc_id``, ``n_bytes``, the maximal ``removed``
    byte ranges, and the ``kept`` bytes, which may contain partial characters.

    Null text is treated as empty. Rows are deduplicated by ``doc_id``, keeping the maximum text, and rows with a null
    ``doc_id`` are dropped. Other columns are ignored.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    with SuffixIndex(length, **index_options) as index:
        for batch_idx in range(batches):
            index.add(
                docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_idx)
            )
        return remove_byte_ranges(docs, index.repeats())


def remove_byte_ranges(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the ranges returned by :meth:`SuffixIndex.repeats` from documents with unique ids.

    The output schema matches :func:`remove_repeated_substrings`.
    """
    spans = repeats.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    joined = _texts(docs).join(spans, "id", "left")
    filled = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("starts", "ends")}
    )
    return filled.mapInArrow(cut_spans, _REMOVAL_SCHEMA)

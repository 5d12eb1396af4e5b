"""Upserts and deletes on a partitioned table that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.ids import id_columns, pack_ids, unpack_ids
from starloom.operators.joins import skew_join
from starloom.operators.sieve import BitmapFilter, key_hashes
from starloom.operators.unions import union_all
from starloom.session import estimate_size_bytes, is_estimated_small
from starloom.sources.literals import collect_distinct_values
from starloom.sources.scratch import temporarily_materialized
from starloom.sources.warehouse import Draft, Release, split_by_shuffle_need
from starloom.tables import Table

# Prefiltering a table before a join pays off once it is this many times the size of the batch.
SIZE_RATIO = 8


def replace_rows(
    draft: Draft,
    table: Table,
    delete_keys: DataFrame,
    partitions: Collection,
    incoming: DataFrame,
    rereadable: bool = False,
) -> None:
    """Delete the rows that match ``delete_keys`` on all of its columns, and append ``incoming``.

    All rows to delete must be in ``partitions``. In large partitions, most retained rows bypass the join, and they
    skip the shuffle entirely if they come from partitioned files. Adopted rows that are already clustered by partition
    also skip it, as do clustered incoming rows if they are ``rereadable`` (cheap enough to scan several times).
    """
    to_shuffle = incoming.select(*table.columns)
    keys = delete_keys.columns
    to_shuffle, clustered = (
        split_by_shuffle_need(to_shuffle, table.partition)
        if rereadable
        else (to_shuffle, None)
    )
    shuffle_free = [clustered]
    if partitions:
        candidates = draft.read(table, partitions)
        if not is_estimated_small(candidates):
            delete_filter = BitmapFilter.of(key_hashes(delete_keys, keys))
            partitioned, adopted = (
                delete_filter.divide(df, keys)[1]
                for df in draft.filed_and_adopted(table, partitions)
            )
            unclustered, clustered = split_by_shuffle_need(adopted, table.partition)
            shuffle_free += [partitioned, clustered]
            to_shuffle = to_shuffle.unionByName(unclustered)
            candidates = delete_filter.divide(candidates, keys)[0]
        to_shuffle = to_shuffle.unionByName(
            skew_join(candidates, delete_keys, keys, "left_anti")
        )
    shuffle_free = [df for df in shuffle_free if df is not None]
    draft.append(
        table,
        to_shuffle,
        retiring=partitions,
        filed=union_all(shuffle_free) if shuffle_free else None,
    )


def _is_much_larger(stored: DataFrame, incoming: DataFrame) -> bool:
    return not is_estimated_small(stored) and estimate_size_bytes(
        stored
    ) > SIZE_RATIO * estimate_size_bytes(incoming)


def prefilter_stored_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows that share a key with ``incoming``.

    Intended for the right side of a left outer or anti join, which cannot broadcast its left side, however small.
    A semi-join can broadcast the incoming keys, which avoids shuffling the whole stored table.
    """
    return (
        stored.join(incoming.select(*keys), list(keys), "left_semi")
        if _is_much_larger(stored, incoming)
        else stored
    )


def find_candidate_matches(
    release: Release, table: Table, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`prefilter_stored_rows` to a partitioned table in which a key may be in any partition.

    If the table is much larger than the batch, it is first probed using only key hashes, and only the partitions
    with a match are read in full.
    """
    stored = release.read(table)
    if not _is_much_larger(stored, incoming):
        return stored
    key_hash = F.xxhash64(*keys).alias("_hash")
    matches = stored.select(key_hash, table.partition).join(
        incoming.select(key_hash), "_hash", "left_semi"
    )
    return prefilter_stored_rows(
        release.read(table, collect_distinct_values(matches, table.partition)),
        incoming,
        keys,
    )


@contextmanager
def _split_upsert_candidates(
    incoming: DataFrame, count: int, stored: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Yield the incoming rows known to be new, the remaining incoming rows, and the stored rows those may match."""
    if is_estimated_small(incoming) and is_estimated_small(stored):
        yield incoming.limit(0), incoming, stored
        return
    with BitmapFilter.of(key_hashes(incoming, keys), count).stored() as incoming_filter:
        stored_candidates, _ = incoming_filter.divide(stored, keys)
        with BitmapFilter.of(
            key_hashes(stored_candidates, keys), count, seed=1
        ).stored() as stored_filter:
            incoming_candidates, new_rows = stored_filter.divide(incoming, keys)
            yield new_rows, incoming_candidates, stored_candidates


def _find_changed_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], partition_col: str
) -> DataFrame:
    """Return new and changed rows. ``_replaces`` flags updates, and ``_from`` holds the replaced row's partition."""
    values = F.struct(*[name for name in incoming.columns if name not in keys])
    joined = pack_ids(incoming).join(
        pack_ids(stored).select(*keys, values.alias("_stored")), list(keys), "left"
    )
    changed_rows = joined.filter(~values.eqNullSafe(F.col("_stored"))).select(
        *incoming.columns,
        F.isnotnull("_stored").alias("_replaces"),
        F.col("_stored")[partition_col].alias("_from"),
    )
    return unpack_ids(changed_rows, id_columns(incoming))


def upsert_rows(
    draft: Draft, table: Table, incoming: DataFrame, keys: Sequence[str]
) -> int:
    """Upsert ``incoming``, which must have one row per key, and return its row count.

    Keys are matched across all partitions, so a row that changes partition leaves no duplicate. Unchanged rows cause
    no write, new keys are appended, and a partition is rewritten only if one of its rows is replaced.

    For large tables, the comparison shuffles little more than the rows with matching keys. This requires scanning
    ``incoming`` several times, so it should be materialized.
    """
    incoming = incoming.select(*table.columns)
    count = incoming.count()
    with _split_upsert_candidates(
        incoming, count, find_candidate_matches(draft, table, incoming, keys), keys
    ) as (new_rows, incoming_candidates, stored_candidates):
        observation = Observation()
        changed_rows = _find_changed_rows(
            incoming_candidates, stored_candidates, keys, table.partition
        ).observe(
            observation,
            F.expr("collect_set(_from) AS losing"),
            F.expr("count(*) AS differing"),
        )
        with temporarily_materialized(changed_rows) as changes:
            metrics = observation.get
            if metrics["differing"] or not new_rows.isEmpty():
                delete_keys = changes.filter("_replaces").select(*keys)
                rows_to_write = new_rows.union(changes.select(*table.columns))
                replace_rows(
                    draft,
                    table,
                    delete_keys,
                    metrics["losing"],
                    rows_to_write,
                    rereadable=True,
                )
    return count

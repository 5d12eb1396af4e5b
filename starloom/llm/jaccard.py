"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Uses prefix filtering: under any global token ordering, two similar sets share a prefix token. A pair becomes a
candidate only if this holds under several orderings (Rong et al., 2013). Each filter runs before more data is shuffled:

1. **Hash order.** A set whose leading tokens are mostly unique to it has no match. This prunes most documents.
2. **Ascending frequency.** Sets that share a prefix token are grouped into a block. Boilerplate sorts last.
3. **Additional random orders.** Within a block, pairs must share a prefix token under each. Only prefixes are shuffled.
4. **Verification.** The full sets of the remaining candidates are intersected.

Identical sets are represented by one document. Blocks are split into tiles of bounded size, so no task receives a whole
large group, and candidate pairs exist only as a tile's bit matrix. Shingles are compared by 64-bit hashes.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle forms one shingle; a
null text or one without words matches nothing. Rows are deduplicated by ``doc_id``, keeping the maximum text, and rows
with a null ``doc_id`` are excluded from matching. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import deduplicate_by_doc_id, text_as_binary
from starloom.llm.set_overlap import TILE_KEY, SimilarityConfig
from starloom.llm.sieve import split_by_key_filter, prefilter_by_keys
from starloom.llm.steps import store
from starloom.operators.graph import connected_components
from starloom.operators.joins import skew_join

_LEADING_TOKENS_SCHEMA = "id bigint, size bigint, spare bigint, lead array<bigint>"
_SETS_SCHEMA = (
    "id bigint, size bigint, digest binary, lead_length bigint, lead_shared bigint, "
    "tokens array<bigint>, prefixes array<array<int>>"
)

# Maximum number of ids to broadcast when filtering a wide table. Larger id lists fall back to a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard self-join. ``chunk_sets`` and ``chunk_tokens`` roughly cap each side of a tile; neither affects results."""

    similarity: SimilarityConfig = SimilarityConfig()
    chunk_sets: int = 256
    chunk_tokens: int = 2**19

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` per document, labelling each component by its smallest id."""
        return self._components(deduplicate_by_doc_id(docs))

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similarity edges between distinct sets, and the mapping from documents to sets.

        The edges are ``source, target``, with the smaller representative first. The mapping is ``doc_id,
        n_shingles, representative``, where the representative is the smallest id with an identical set.
        """
        with self._distinct_sets(deduplicate_by_doc_id(docs)) as (sets, membership):
            return self._links(sets, spanning=False), membership

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row for the smallest id in each component, plus all rows with a null id, preserving all columns.

        A key prefilter lets nearly all retained rows bypass the anti join that removes the duplicates.
        """
        keyed_docs = deduplicate_by_doc_id(docs)
        dup_ids = store(
            self._components(keyed_docs)
            .filter("doc_id <> component_id")
            .select("doc_id")
        ).rows
        candidates, unmatched = split_by_key_filter(
            keyed_docs, dup_ids, F.col("doc_id").cast("bigint")
        )
        return (
            docs.filter("doc_id IS NULL")
            .union(unmatched)
            .unionByName(candidates.join(dup_ids, "doc_id", "left_anti"))
        )

    def _components(self, docs: DataFrame) -> DataFrame:
        with self._distinct_sets(docs) as (sets, membership):
            labels = connected_components(
                self._links(sets, spanning=True)
            ).withColumnRenamed("node", "representative")
        return skew_join(membership, labels, "representative").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, representative) AS component_id",
        )

    def _isolated(self, texts: DataFrame) -> DataFrame:
        """Return ``id, size`` of sets pruned by the hash-order filter. A frequent token shuffles one row per task."""
        leading_tokens = texts.mapInArrow(self.similarity.leads, _LEADING_TOKENS_SCHEMA)
        postings = leading_tokens.select(
            "id", "size", "spare", F.explode("lead").alias("token")
        )
        set_aggs = [F.min(name).alias(name) for name in ("id", "size", "spare")]
        singleton_tokens = (
            postings.groupBy("token")
            .agg(F.count("*").alias("holders"), *set_aggs)
            .filter("holders = 1")
        )
        return (
            singleton_tokens.groupBy("id", "size", "spare")
            .count()
            .filter("count > spare")
            .select("id", "size")
        )

    @contextmanager
    def _distinct_sets(self, docs: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the distinct candidate sets, keyed by representative id, and the mapping from documents to sets."""
        texts = docs.select(
            F.col("doc_id").cast("bigint").alias("id"), text_as_binary().alias("text")
        )
        isolated = store(self._isolated(texts)).rows
        candidate_texts = _exclude_resolved_texts(texts, isolated.select("id"))
        with store(
            candidate_texts.mapInArrow(self.similarity.whole_sets, _SETS_SCHEMA)
        ) as candidate_sets:
            non_empty_sets = candidate_sets.filter("size > 0")
            min_ids = non_empty_sets.groupBy("digest").agg(
                F.min("id").alias("representative")
            )
            id_mapping = store(
                skew_join(candidate_sets, min_ids, "digest").select(
                    "id", "size", "representative"
                )
            ).rows
            representative_ids = _broadcast_ids_if_small(
                id_mapping.filter("id = representative").select("id")
            )
            distinct_sets = store(
                non_empty_sets.drop("digest").join(
                    representative_ids, "id", "left_semi"
                )
            )
        membership = id_mapping.unionByName(
            isolated, allowMissingColumns=True
        ).selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "coalesce(representative, id) AS representative",
        )
        with distinct_sets as sets:
            yield sets, membership

    def _links(self, sets: DataFrame, spanning: bool) -> DataFrame:
        """Return all similarity edges or, if ``spanning``, enough pairs to produce the same connected components."""
        with store(_select_prefix_tokens(sets)) as prefixes, store(
            _assign_blocks(prefixes)
        ) as members:
            blocks = members.groupBy("block").agg(
                self._chunks(F.lit(True)).alias("chunks"),
                F.min_by("id", F.xxhash64("id")).alias("pivot"),
                F.expr(
                    "every(size(earlier) > 0) AND min(get(earlier, 0)) = max(get(earlier, 0)) AS met_before"
                ),
            )
            active_members = skew_join(
                members, blocks.filter("NOT met_before"), "block", "inner"
            ).drop("met_before")
            with store(
                self._with_cores(active_members, sets, spanning)
            ) as flagged_members:
                prefix_df = self._tiles(flagged_members).join(
                    sets.select("id", "prefixes"), "id"
                )
                candidates = _repartition_by_tile(prefix_df).mapInArrow(
                    self.similarity.candidate_members, prefix_df.schema
                )
                token_df = _repartition_by_tile(
                    candidates.join(sets.select("id", "tokens"), "id")
                )
                verify = partial(self.similarity.verified_links, spanning=spanning)
                pivot_edges = flagged_members.filter("core").select("id", "pivot")
                return store(
                    token_df.mapInArrow(verify, "source bigint, target bigint").union(
                        pivot_edges
                    )
                ).rows

    def _with_cores(
        self, members: DataFrame, sets: DataFrame, spanning: bool
    ) -> DataFrame:
        """Add a ``core`` flag marking the members of multi-tile blocks that match their block's pivot.

        Core members are already connected and need no pairwise comparison, so a large cluster of near-duplicates takes
        linear time. The ``pivot`` is the nearest neighbour of a random member, since the nearest neighbour of a copy
        is usually the original.
        """
        if not spanning:
            return members.withColumn("core", F.lit(False))
        large_blocks = store(
            members.filter("chunks > 1").select("block", "id", "pivot")
        ).rows
        rank_key = F.expr("struct(id <> pivot, common / united, id)")
        pivots = (
            _with_pivot_overlap(large_blocks, sets)
            .groupBy("block")
            .agg(F.max_by("id", rank_key).alias("pivot"))
        )
        pivot_pairs = store(skew_join(large_blocks.drop("pivot"), pivots, "block")).rows
        threshold_pct = self.similarity.percent
        matches = _with_pivot_overlap(pivot_pairs, sets).filter(
            f"candidate AND 100 * common >= {threshold_pct} * united"
        )
        core_members = matches.selectExpr("block", "id", "pivot", "true AS core")
        return (
            members.drop("pivot")
            .join(core_members, ["block", "id"], "left")
            .fillna(False, "core")
        )

    def _chunks(self, condition: Column) -> Column:
        """Return an aggregate for the number of chunks needed to hold a block's members that satisfy ``condition``."""
        n_tokens = F.sum(F.when(condition, F.col("size")).otherwise(0))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / self.chunk_sets, n_tokens / self.chunk_tokens
            )
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Return one row per member and tile. A tile is a pair of a block's chunks, at most one of them a core chunk."""
        is_core = F.col("core")
        counts = members.groupBy("block").agg(
            self._chunks(~is_core).alias("rim"), self._chunks(is_core).alias("inner")
        )
        chunk_id = F.expr(
            "IF(core, rim + pmod(xxhash64(id), inner), pmod(xxhash64(id), rim))"
        )
        return (
            skew_join(members, counts.filter("rim > 0"), "block", "inner")
            .withColumn("chunk", chunk_id)
            .withColumn(
                "other", F.expr("explode(sequence(0L, IF(core, rim, rim + inner) - 1))")
            )
            .withColumns(
                {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
            )
            .select(*TILE_KEY, "chunk", "id", "size", "earlier")
        )


def _broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _exclude_resolved_texts(texts: DataFrame, resolved_ids: DataFrame) -> DataFrame:
    """Drop texts with a resolved ``id``. Most are resolved, so prefilter the texts if the ids cannot be broadcast."""
    if resolved_ids.count() <= MAX_BROADCAST_IDS:
        return texts.join(F.broadcast(resolved_ids), "id", "left_anti")
    unresolved_ids = store(
        texts.select("id").join(resolved_ids, "id", "left_anti")
    ).rows
    return prefilter_by_keys(texts, unresolved_ids, "id").join(
        unresolved_ids, "id", "left_semi"
    )


def _with_pivot_overlap(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add a ``candidate`` flag and intersection (``common``) and union (``united``) sizes to ``block, id, pivot``."""
    pivots = sets.join(
        _broadcast_ids_if_small(members.filter("id = pivot")), "id"
    ).selectExpr("block", "tokens AS pivot_tokens", "prefixes AS pivot_prefixes")
    pairs = skew_join(
        sets.join(_broadcast_ids_if_small(members), "id"), pivots, "block"
    )
    return pairs.withColumn(
        "common", F.expr("BIGINT(size(array_intersect(tokens, pivot_tokens)))")
    ).selectExpr(
        *members.columns,
        "NOT array_contains(zip_with(prefixes, pivot_prefixes, (a, b) -> arrays_overlap(a, b)), false) AS candidate",
        "common",
        "size + size(pivot_tokens) - common AS united",
    )


def _select_prefix_tokens(sets: DataFrame) -> DataFrame:
    """Return ``id, size, token`` for each set's rarest leading tokens, enough to share one with every similar set."""
    postings = sets.selectExpr(
        "id",
        "size",
        "lead_shared",
        "explode(slice(tokens, 1, INT(lead_length))) AS token",
    )
    shared_tokens = postings.groupBy("token").count().filter("count > 1")
    ranked_tokens = (
        skew_join(postings, shared_tokens, "token", "inner")
        .groupBy("id", "size", "lead_shared")
        .agg(F.expr("sort_array(collect_list(struct(count, token))).token AS tokens"))
    )
    prefix_length = "INT(greatest(size(tokens) - lead_shared + 1, 0))"
    return ranked_tokens.selectExpr(
        "id", "size", f"explode(slice(tokens, 1, {prefix_length})) AS token"
    )


def _assign_blocks(prefixes: DataFrame) -> DataFrame:
    """Return ``block, id, size, earlier``. Sets that share a token form a block, keyed by their smallest id.

    Near-duplicates share many tokens but few blocking keys, so each is in few blocks. ``earlier`` lists a member's
    blocks with smaller keys; a pair is assigned to the first block that contains both sets.
    """
    block_keys = prefixes.groupBy("token").agg(
        F.min("id").alias("block"), F.count("*").alias("holders")
    )
    keyed_prefixes = skew_join(
        prefixes, block_keys.filter("holders > 1"), "token", "inner"
    )
    blocks_per_set = keyed_prefixes.groupBy("id", "size").agg(
        F.sort_array(F.collect_set("block")).alias("blocks")
    )
    exploded_df = blocks_per_set.selectExpr("*", "posexplode(blocks) AS (place, block)")
    return exploded_df.selectExpr(
        "block", "id", "size", "slice(blocks, 1, place) AS earlier"
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "chunk")

"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Compute a signature per document and deduplicate documents with identical shingle sets.
2. Index each document by its *entries* (coordinate-value pairs). Its *prefix* holds its rarest
   entries, sized so that two documents meeting the match threshold must have colliding prefixes.
3. Compare each document with its *anchor*, the most representative document in its prefix's posting
   lists. Each anchor has one *group* of linked documents and another of unlinked ones. This takes
   one comparison per document, regardless of how many near-duplicates a text has.
4. Join groups on their prefix entries. Compare candidate groups in blocks of bounded size, counting
   collisions per document and verifying matches on the full shingle sets.
5. Compute connected components from the links.

Anchors and blocks only determine where a pair is compared. A pair is skipped only if it is already
connected or matches on too few coordinates; posting lists and groups are never truncated.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_get,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
)

from paykiln.llm.arrays import rebatch_by_bytes, list_array
from paykiln.llm.columns import sanitized_text
from paykiln.llm.minhash import (
    PREFIX_COLLISIONS,
    Block,
    SimilarityConfig,
    shingle_sets,
    signatures,
    spanning_links,
)
from paykiln.operators.graph import connected_components
from paykiln.operators.joins import deduplicate_by_key, salted_lookup_join
from paykiln.session import temporary_defaults
from paykiln.storage.scratch import materialize, passing_states

# Average number of shingles and signature entries per block. A task compares two blocks at a time.
BLOCK_ENTRIES = 2**18

# Bytes of text per batch, sized so that shingle sets stay in the CPU cache while being permuted.
_SKETCH_BYTES = 2**20

# Each step materializes its output, so its shuffle files can be deleted as soon as it finishes.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SKETCH = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, signature array<bigint>"
)


def _sketch_batches(
    similarity: SimilarityConfig, with_shingles: bool, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(stream, _SKETCH_BYTES):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        entries = signatures(shingles, offsets, similarity.coordinates).ravel()
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ],
            "signature": list_array(
                entries, np.arange(len(offsets)) * similarity.coordinates
            ),
        }
        if with_shingles:
            columns["shingles"] = list_array(shingles.view(np.int64), offsets)
        yield pa.record_batch(columns)


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, with_shingles: bool
) -> DataFrame:
    """Return one row per ``doc_id`` with its shingle count, fingerprint and MinHash signature."""
    schema = f"{_SKETCH}, shingles array<bigint>" if with_shingles else _SKETCH
    sketches = texts.mapInArrow(
        partial(_sketch_batches, similarity, with_shingles), schema
    )
    return deduplicate_by_key(sketches, ["doc_id"], "fingerprint")


def _compute_prefixes(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the ``prefix`` of each distinct shingle set with enough shared entries to match.

    ``typical`` is the total length of the posting lists of its shared entries.
    """
    distinct_sketches = deduplicate_by_key(
        sketches.where("n_shingles > 0"), ["fingerprint"], "doc_id"
    )
    # Salt each posting list into 64 buckets (lanes). A bitmask tracks which ones need its length.
    postings = distinct_sketches.select(
        "doc_id",
        pmod(F.hash("doc_id"), lit(64)).alias("lane"),
        explode("signature").alias("entry"),
    )
    posting_lengths = (
        postings.groupBy("entry")
        .agg(
            count("*").alias("length"),
            expr("bit_or(shiftleft(1L, lane))").alias("lanes"),
        )
        .where("length > 1")
        .withColumn("lane", explode(sequence(lit(0), lit(63))))
        .where(bit_get("lanes", "lane") == 1)
    )
    shared_entries = (
        postings.join(posting_lengths.drop("lanes"), ["entry", "lane"])
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("length", "entry")))["entry"].alias(
                "entries"
            ),
            F.sum("length").alias("typical"),
        )
        .where(size("entries") >= similarity.min_matches)
    )
    # Entries unique to one set are the rarest, so they implicitly fill the start of the prefix.
    length = size("entries") - similarity.min_matches + PREFIX_COLLISIONS
    return shared_entries.select(
        "doc_id", "typical", F.slice("entries", 1, length).alias("prefix")
    )


def _select_anchors(prefixes: DataFrame) -> DataFrame:
    """Select an anchor for each document, which may be the document itself.

    The anchor has the highest ``typical`` score among documents that share a prefix entry with it.
    """
    postings = prefixes.select("doc_id", "typical", explode("prefix").alias("entry"))
    best_per_entry = postings.groupBy("entry").agg(
        F.max(struct("typical", "doc_id")).alias("best")
    )
    candidates = salted_lookup_join(
        postings, best_per_entry, ["entry"], "inner", spread_by="doc_id"
    )
    return candidates.groupBy("doc_id").agg(F.max("best")["doc_id"].alias("anchor"))


def _group_by_anchor(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each document a ``group`` key: its anchor and whether it is linked to that anchor."""
    anchors = candidates.select("doc_id", struct("n_shingles", "signature", "shingles"))

    def count_overlap(col_name: str) -> Column:
        return size(array_intersect(col_name, f"its.{col_name}")).cast("bigint")

    is_linked = (
        count_overlap("signature") >= similarity.min_matches
    ) & similarity.holds(
        count_overlap("shingles"), col("n_shingles"), col("its.n_shingles")
    )
    joined = salted_lookup_join(
        candidates, anchors.toDF("anchor", "its"), ["anchor"], "inner", "doc_id"
    )
    group = struct("anchor", is_linked.alias("linked"))
    return joined.select(
        group.alias("group"), "doc_id", "prefix", "signature", "shingles"
    )


def _find_candidate_group_pairs(members: DataFrame) -> DataFrame:
    """Return the (``left``, ``right``) group pairs that may contain undiscovered links."""
    postings = members.select("group", explode("prefix").alias("entry")).distinct()
    left, right = col("left"), col("right")
    return (
        postings.toDF("left", "entry")
        .join(postings.toDF("right", "entry"), "entry")
        .where((left < right) | ((left == right) & ~left["linked"]))
        .groupBy("left", "right")
        .count()
        .where(col("count") >= PREFIX_COLLISIONS)
        .drop("count")
    )


def _block_pairs(members: DataFrame, block_entries: int) -> DataFrame:
    """Expand candidate group pairs into block pairs, with the members of both blocks."""
    n_entries = F.sum(size("shingles") + size("signature"))
    block_counts = members.groupBy("group").agg(
        ceil(n_entries / block_entries).alias("blocks")
    )
    blocks = (
        salted_lookup_join(
            members, block_counts, ["group"], "inner", spread_by="doc_id"
        )
        .groupBy("group", pmod(F.hash("doc_id"), "blocks").alias("block"))
        .agg(collect_list(struct("doc_id", "prefix", "signature", "shingles")))
    )
    pairs = _find_candidate_group_pairs(members)
    for side in ("left", "right"):
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        pairs = pairs.join(block_counts.toDF(side, "blocks"), side)
        pairs = pairs.withColumn(f"{side}_block", block_ids).drop("blocks")
    pairs = pairs.where("left != right OR left_block <= right_block")
    for side in ("left", "right"):
        join_keys = [side, f"{side}_block"]
        pairs = pairs.join(blocks.toDF(*join_keys, f"{side}_members"), join_keys)
    return pairs.select("left", "left_members", "right", "right_members")


def _link_blocks(
    similarity: SimilarityConfig, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def init_components(group: dict, block: Block) -> np.ndarray:
        return (
            np.full_like(block.doc_ids, group["anchor"])
            if group["linked"]
            else block.doc_ids
        )

    for batch in stream:
        links = []
        for left_group, left_rows, right_group, right_rows in zip(
            *batch.columns, strict=True
        ):
            left = Block(left_rows.values)
            right = Block(right_rows.values)
            components = [
                init_components(left_group.as_py(), left),
                init_components(right_group.as_py(), right),
            ]
            links += spanning_links(left, right, np.concatenate(components), similarity)
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _find_linked_components(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_entries: int,
) -> DataFrame:
    """Return the ``component`` of each distinct linked shingle set. ``node`` is its smallest id."""
    with passing_states("candidates") as checkpoint:
        prefixes = checkpoint(_compute_prefixes(sketches, similarity))
        # Full shingle sets are as large as the texts, so only build them for documents with a prefix.
        candidates = _compute_sketches(
            texts.join(prefixes, "doc_id", "left_semi"), similarity, with_shingles=True
        )
        candidates = checkpoint(
            candidates.join(prefixes, "doc_id").join(
                _select_anchors(prefixes), "doc_id"
            )
        )
        members = checkpoint(_group_by_anchor(candidates, similarity))
        anchor_links = (
            members.where("group.linked")
            .select("doc_id", "group.anchor")
            .toDF("a", "b")
        )
        block_links = _block_pairs(members, block_entries).mapInArrow(
            partial(_link_blocks, similarity), "a bigint, b bigint"
        )
        return connected_components(anchor_links.union(block_links))


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` per document.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle produces
    one shingle. ``component_id`` is the smallest id in the component, and that document is marked
    ``kept``. The search runs eagerly and writes intermediate results to the shared scratch directory.

    Null or blank text has no shingles and is never linked; long text is not truncated. Rows are
    deduplicated by id, with a deterministic choice if their texts differ. Rows with a null id are
    excluded. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    with temporary_defaults(docs.sparkSession, _FREE_SHUFFLE_FILES):
        sketches = materialize(
            _compute_sketches(texts, similarity, with_shingles=False), "sketches"
        )
        nodes = _find_linked_components(texts, sketches, similarity, block_entries)

    min_ids = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled_nodes = salted_lookup_join(
        nodes, min_ids, ["component"], "inner", spread_by="node"
    )
    component_lookup = (
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .join(labelled_nodes, "node", "left")
        .select("fingerprint", coalesce("smallest", "node").alias("smallest"))
    )
    component_id = coalesce("smallest", "doc_id")
    return salted_lookup_join(
        sketches, component_lookup, ["fingerprint"], "left", spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per near-duplicate component.

    Rows with a null id cannot be assigned to a component and are always retained.
    """
    duplicate_ids = (
        near_duplicate_components(docs, similarity).where("NOT kept").select("doc_id")
    )
    # Pack the input columns into a struct to avoid name collisions with internal columns.
    rows = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = deduplicate_by_key(
        rows.join(duplicate_ids, "doc_id", "left_anti"), ["doc_id"], F.hash("row.text")
    )
    return deduplicated.select("row.*").union(docs.where(col("doc_id").isNull()))

"""Near-duplicate clustering using an exact Jaccard join of word n-gram sets with rarest-first prefix filtering.

Two sets can only match if their prefixes share an n-gram. Candidate pairs go through length, positional and suffix
filters and are verified once. To avoid generating every pair within a cluster, each n-gram's documents are first
compared with a single representative, the hub. After that, only documents in different connected components are
paired, since edges within a component cannot change the result.
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from demandloom.llm.components import connected_components
from demandloom.llm.jaccard import JaccardBounds
from demandloom.llm.shingles import SHARD_BYTES, frequency_ordered_shingles
from demandloom.operators.ordering import top_k
from demandloom.workspace import checkpoint_and_cleanup

# The postings of a frequent prefix n-gram are salted into buckets (tiles) of about this size.
TILE_POSTINGS = 512

# Retry with new hubs while the candidate pairs per posting exceed this limit and the pair count keeps dropping.
PAIRS_PER_POSTING = 32


def find_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A document is the set of `words`-word shingles in its full text, split on ASCII whitespace with A-Z lower-cased.
    A shorter text has one shingle. A null or blank text has none and matches nothing. Two documents match if their
    Jaccard similarity is at least `threshold`. Shingles are compared by 56-bit hashes.

    Ids are integers, and rows with the same id are one node in the similarity graph. Each input row produces one
    output row, including duplicates. A row with a null id matches nothing and has a null component. Other columns
    are ignored, and empty input returns no rows.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    bounds = JaccardBounds(Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"), col(text_column).alias("text")
    )
    sets = checkpoint_and_cleanup(
        frequency_ordered_shingles(texts, words, bounds.threshold, shard_bytes)
    )
    is_eligible = col("digest").isNotNull() & col("doc_id").isNotNull()
    digest_groups = sets.filter(is_eligible).groupBy("digest", "size")
    distinct_sets = checkpoint_and_cleanup(
        digest_groups.agg(F.min("doc_id").alias("node"), first("grams").alias("grams"))
    )

    clustered = distinct_sets.join(
        _find_similarity_components(distinct_sets, bounds), "node", "left"
    )
    components = checkpoint_and_cleanup(
        clustered.select("digest", coalesce("component", "node").alias("component"))
    )
    eligible_docs = (
        sets.filter(is_eligible)
        .join(components, "digest")
        .select("doc_id", "size", "component")
    )
    ineligible_docs = sets.filter(~is_eligible).select("doc_id", "size", "doc_id")
    return eligible_docs.union(ineligible_docs).toDF(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, preserving all columns.

    Rows with no near duplicates are kept. Rows with the same id and text are deduplicated.
    """
    components = find_near_duplicates(docs, words, threshold, id_column, text_column)
    duplicate_ids = checkpoint_and_cleanup(
        components.filter("doc_id != component_id").select("doc_id")
    )
    rows = docs.select(
        col(id_column).alias("doc_id"),
        sha2(text_column, 256).alias("digest"),
        struct("*"),
    )
    canonical_rows = rows.toDF("doc_id", "digest", "row").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return top_k(canonical_rows, 1, ["digest"], by=["doc_id", "digest"]).select("row.*")


def _find_similarity_components(sets: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """Return the connected components of the similarity graph over distinct sets.

    Each lookup table is checkpointed before it is joined, so adaptive query execution can split skewed join keys.
    """
    postings = _prefix_postings(sets, bounds)
    verified_pairs = None
    prev_n_pairs = math.inf
    for attempt in itertools.count():
        verified_pairs = _with_verified(
            verified_pairs, _hub_candidate_pairs(postings, attempt), sets, bounds
        )
        components = connected_components(
            verified_pairs.filter("linked").select("low", "high")
        )
        postings = _unresolved_postings(postings, components, bounds)
        n_postings, n_pairs = postings.selectExpr(
            "count(*)", "sum(if(indexed, if(leads, 0, leaders) + others, 0D))"
        ).first()
        if not n_pairs:
            return components
        if n_pairs <= PAIRS_PER_POSTING * n_postings or n_pairs > 0.75 * prev_n_pairs:
            break
        prev_n_pairs = n_pairs
    verified_pairs = _with_verified(
        verified_pairs, _cross_component_pairs(postings), sets, bounds
    )
    return connected_components(verified_pairs.filter("linked").select("low", "high"))


def _prefix_postings(sets: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """Return one posting per shared `gram` in each `node`'s prefix, with its `position` and the set's `size`.

    `indexed` marks the shorter prefix in which the smaller set of a matching pair must have their first shared n-gram.
    """
    size, position = col("size"), col("position")
    n_unshared = size - F.size("grams")
    prefixes = sets.select(
        "node",
        size,
        n_unshared.alias("unshared"),
        F.slice("grams", 1, bounds.prefix_length(size) - n_unshared),
    ).toDF("node", "size", "unshared", "prefix")
    exploded = prefixes.select(
        "node", size, "unshared", posexplode("prefix").alias("place", "gram")
    )
    postings = exploded.selectExpr(
        "gram", "node", "size", "unshared + place AS position"
    )
    return postings.withColumn("indexed", bounds.is_enough(size - position, size, size))


def _hub_candidate_pairs(postings: DataFrame, attempt: int) -> DataFrame:
    """Pair each posting with its n-gram's hub: the document with the fewest rarer n-grams, or a random one on retries."""
    sort_key = xxhash64("node", lit(attempt)) if attempt else col("position")
    hub = F.min(struct(sort_key, _posting_struct().alias("posting"))).posting
    hubs = checkpoint_and_cleanup(
        postings.filter("indexed").groupBy("gram").agg(hub.alias("other"))
    )
    return postings.select("gram", _posting_struct().alias("one")).join(hubs, "gram")


def _unresolved_postings(
    postings: DataFrame, components: DataFrame, bounds: JaccardBounds
) -> DataFrame:
    """Return the postings that could still merge two components, each with its `component`.

    `leads` flags postings in the n-gram's largest component. `leaders` counts those postings and `others` the rest.
    """
    labelled = postings.select("gram", "node", "size", "position", "indexed").join(
        components, "node", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    component_stats = labelled.groupBy("gram", "component").agg(
        count("*").alias("members"),
        expr("min(size) FILTER (WHERE indexed)").alias("smallest"),
    )
    gram_stats = component_stats.groupBy("gram").agg(
        max_by("component", "members").alias("leader"),
        F.max("members").alias("leaders"),
        (F.sum("members") - F.max("members")).alias("others"),
        F.min("smallest").alias("smallest"),
    )
    cross_component = labelled.join(
        checkpoint_and_cleanup(
            gram_stats.filter("others > 0 AND smallest IS NOT NULL")
        ),
        "gram",
    )
    size = col("size")
    candidates = cross_component.filter(
        bounds.is_enough(size - col("position"), size, col("smallest"))
    )
    return checkpoint_and_cleanup(
        candidates.select(
            *labelled.columns, "leaders", "others", expr("component = leader AS leads")
        )
    )


def _cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Pair each indexed posting with the postings of larger sets in other components, using a salted join.

    Each n-gram's largest component gets its own negative salts, to which only other components are replicated.
    """
    n_leader_tiles, n_other_tiles = (
        ceil(col(name) / TILE_POSTINGS) for name in ("leaders", "others")
    )
    node_hash = xxhash64("node")
    in_largest = col("leads")
    salt = when(in_largest, -1 - pmod(node_hash, n_leader_tiles)).otherwise(
        pmod(node_hash, n_other_tiles)
    )
    exploded_salt = explode(
        sequence(when(in_largest, 0).otherwise(-n_leader_tiles), n_other_tiles - 1)
    )
    salted = postings.select(
        "gram",
        salt.alias("tile"),
        _posting_struct().alias("one"),
        col("component").alias("group"),
    )
    replicated = postings.filter("indexed").select(
        "gram",
        exploded_salt.alias("tile"),
        _posting_struct().alias("other"),
        "component",
    )
    joined = salted.join(replicated, ["gram", "tile"])
    return joined.filter("group != component AND other < one").select(
        "gram", "one", "other"
    )


def _with_verified(
    known: DataFrame | None, meetings: DataFrame, sets: DataFrame, bounds: JaccardBounds
) -> DataFrame:
    """Filter and verify the new (`one`, `other`) candidate pairs in `meetings`, and append the results to `known`."""
    left, right = col("one"), col("other")
    candidates = meetings.filter(
        (left.node != right.node)
        & bounds.passes_length_filter(left.size, right.size)
        & bounds.passes_positional_filter(left, right)
    )
    pair_keys = least(left.node, right.node).alias("low"), greatest(
        left.node, right.node
    ).alias("high")
    pairs = candidates.groupBy(*pair_keys).agg(F.min("gram").alias("gram"))
    if known is not None:
        pairs = pairs.join(known, ["low", "high"], "left_anti")
    for side in ("low", "high"):
        pairs = pairs.join(
            sets.select("node", "size", "grams").toDF(
                side, f"{side}_size", f"{side}_grams"
            ),
            side,
        )
    verified_pairs = checkpoint_and_cleanup(
        pairs.mapInArrow(bounds.verify, "low long, high long, linked boolean")
    )
    return verified_pairs if known is None else known.union(verified_pairs)


def _posting_struct() -> Column:
    return struct("size", "node", "position")

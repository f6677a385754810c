"""Near-duplicate clustering with an exact size-aware set similarity join (Deng, Tao and Li, 2018).

Two similar sets share several shingles in their prefixes. *Small* sets, which have few prefix
shingles in common with any other set, are paired by enumerating their two-shingle subsets. *Large*
sets scan the posting lists of their shingles and count co-occurrences. The size boundary between
the two is chosen to minimize the estimated cost. Every candidate pair is then verified against the
full shingle sets.

Only the connected components are needed, so sets already known to be connected are never compared.
Before the join, each set is compared with a few hubs, which connects large clusters of
near-duplicates at linear cost. The exact join finds any matches that this step misses.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from larder.llm.documents import ROW_KEY, row_key, unused_column_name
from larder.llm.joins import connected_components, join_aggregate
from larder.llm.shingles import (
    SimilarityConfig,
    meets_jaccard_threshold,
    prefilter_shingle_sets,
)
from larder.operators.frames import first_row_per_key
from larder.runtime import checkpoint

LONG_POSTING_LIST_SIZE = 16
MAX_SIZE_BOUNDARY = 64
# Posting lists longer than this are sharded across tasks.
SHARD_MEMBERS = 4096
# Cost of shuffling one subset, measured in pairwise comparisons within a posting list.
SUBSET_COST = 4

_POSTING_COLUMNS = ("list", "place", "node", "component", "size", "witnesses")


def find_near_duplicate_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates.

    Texts are split into words on ASCII whitespace, and A-Z is lowercased. A text with fewer words
    than the shingle size forms a single shingle. Null texts and texts without words never match.
    Duplicate rows match like any other copies. Rows with a null id can connect other rows, but
    never supply the component id. Other columns are ignored. ``boundary`` overrides the cost-based
    size boundary and never changes the result.
    """
    members = _assign_duplicate_groups(documents, similarity, boundary)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_aggregate(members, component_ids, ["group"]).select(
        "doc_id", col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id (nulls last) from each component, unchanged."""
    join_key = unused_column_name(documents, ROW_KEY)
    canonical_key = F.min(struct(isnull("doc_id"), "doc_id", ROW_KEY))[ROW_KEY]
    canonical_keys = (
        _assign_duplicate_groups(documents, similarity, None)
        .groupBy("group")
        .agg(canonical_key.alias(join_key))
    )
    distinct_rows = first_row_per_key(
        documents.withColumn(join_key, row_key()), [join_key], "doc_id"
    )
    return distinct_rows.join(
        checkpoint(canonical_keys.select(join_key)), join_key, "left_semi"
    ).drop(join_key)


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig, boundary: int | None
) -> DataFrame:
    """Assign each document a ``group`` key that uniquely identifies its connected component."""
    doc_metadata, sets = prefilter_shingle_sets(documents, similarity)
    components = _with_component_labels(
        sets.select("node", "set_id"), _similarity_join(sets, similarity, boundary)
    )
    group_key = coalesce(
        unhex(F.hex("component")), when(col("size") > 0, col("set_id")), col(ROW_KEY)
    )
    members = doc_metadata.join(components, "set_id", "left")
    return checkpoint(
        members.select("doc_id", ROW_KEY, "size", group_key.alias("group"))
    )


def _similarity_join(
    sets: DataFrame, similarity: SimilarityConfig, boundary: int | None
) -> DataFrame:
    """Repeat hub matching while the comparison count is high and halving, then join exactly."""
    exploded_prefix = posexplode("prefix").alias("place", "list")
    components = sets.selectExpr("node", "node AS component").limit(0)
    prev_comparisons = math.inf
    for iteration in count():
        pairs = _generate_hub_pairs(
            _with_component_labels(sets, components), similarity, iteration
        )
        components = connected_components(
            components.union(_verified(pairs, sets, similarity))
        )
        prefixes = checkpoint(
            _with_component_labels(
                sets.select("node", "size", "witnesses", "prefix"), components
            )
        )
        postings = checkpoint(
            _filter_cross_component_postings(
                prefixes.select("*", exploded_prefix), similarity
            )
        )
        num_postings, comparisons = postings.selectExpr(
            "count(*)", "nvl(sum(double(strangers)), 0)"
        ).first()
        if (
            comparisons <= LONG_POSTING_LIST_SIZE * num_postings
            or comparisons > prev_comparisons / 2
        ):
            break
        prev_comparisons = comparisons

    edges = _verified(
        _generate_candidate_pairs(postings, similarity, boundary), sets, similarity
    )
    return connected_components(components.union(edges))


def _min_overlap(size: str, other_size: str, similarity: SimilarityConfig) -> Column:
    percent = similarity.percent
    return expr(
        f"({percent} * ({size} + {other_size}) + {99 + percent}) DIV {100 + percent}"
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _filter_cross_component_postings(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep postings from lists that span multiple components, and apply a positional filter.

    A posting is dropped if its position is too late to reach the minimum overlap even with the
    smallest set in the list. Adds ``members`` (the list length), ``in_majority`` (whether the set
    is in the list's largest component), ``strangers`` (an upper bound on its comparisons with sets
    in other components) and ``signature`` (a MinHash of the list's members).
    """
    node_hash = F.hash("node")
    list_stats = (
        postings.groupBy("list", "component")
        .agg(
            F.count("*").alias("sets"),
            F.min("size").alias("size"),
            F.min(node_hash).alias("draw"),
        )
        .groupBy("list")
        .agg(
            F.sum("sets").alias("members"),
            F.max(struct("sets", "component")).alias("most"),
            F.min("size").alias("smallest"),
            F.min("draw").alias("signature"),
        )
        .filter("members > most.sets")
    )
    return (
        join_aggregate(postings.select(*_POSTING_COLUMNS), list_stats, ["list"])
        .filter(
            _min_overlap("size", "smallest", similarity)
            < expr("size - place + witnesses")
        )
        .selectExpr(
            *_POSTING_COLUMNS,
            "members",
            "signature",
            "component = most.component AS in_majority",
            "members - if(component = most.component, most.sets, 1) AS strangers",
        )
    )


def _generate_hub_pairs(
    sets: DataFrame, similarity: SimilarityConfig, iteration: int
) -> DataFrame:
    """Bucket sets by MinHash and size band, and pair each set with the hubs of its buckets.

    In the first iteration, the hub is the set with the most common prefix, as it is closest to the
    original that the bucket's sets were copied from. Later iterations choose the hub by hash.
    """
    salt = lit(iteration)
    bucket_keys = ["min_hash", "band"]
    band = floor(
        log(101 / similarity.percent, "size") + xxhash64("min_hash", salt) / 2.0**64
    )
    priority = struct(col("commonness") * int(not iteration), xxhash64("set_id", salt))
    members = sets.withColumn("min_hash", explode("min_hashes")).select(
        "node", "component", "min_hash", band.alias("band"), priority.alias("priority")
    )
    hub = max_by(struct("node", "component"), "priority").alias("hub")
    return (
        join_aggregate(members, members.groupBy(bucket_keys).agg(hub), bucket_keys)
        .filter("component != hub.component")
        .selectExpr("node", "hub.node AS hub")
        .distinct()
    )


def _generate_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig, boundary: int | None
) -> DataFrame:
    """Return all pairs of sets in different components whose prefixes overlap enough to match."""
    sorted_postings = sort_array(
        collect_list(struct("place", struct("*").alias("entry")))
    )
    postings_by_node = checkpoint(
        postings.groupBy("node").agg(
            sorted_postings["entry"].alias("entries"),
            F.sum(col("strangers").cast("double")).alias("scan_cost"),
        )
    )
    is_large = F.size("entries") > (
        choose_size_boundary(postings_by_node) if boundary is None else boundary
    )

    # Require only one shared shingle for sets in long posting lists, to avoid scanning more lists.
    has_long_lists = col("scan_cost") > LONG_POSTING_LIST_SIZE * F.size("entries")
    shingle_postings = postings_by_node.select(
        inline("entries"),
        is_large.alias("scans"),
        (is_large & has_long_lists).alias("is_frugal"),
    ).withColumn("witnesses", expr("if(is_frugal, 1, witnesses)"))

    subsets = (
        postings_by_node.filter(~is_large)
        .select("entries", posexplode("entries").alias("earlier", "second"))
        .select(
            "second.*", explode(F.slice("entries.list", 1, "earlier")).alias("first")
        )
        .withColumns({"list": xxhash64("first", "list"), "witnesses": lit(1)})
        # The first shared subset can end one position past the limit for the first shared shingle.
        .withColumn("place", col("place") - 1)
    )
    subset_postings = _filter_cross_component_postings(subsets, similarity).withColumn(
        "scans", lit(True)
    )
    return _probe_posting_lists(
        shingle_postings.drop("is_frugal").unionByName(subset_postings), similarity
    )


def choose_size_boundary(postings_by_node: DataFrame) -> int:
    """Return the size limit for small sets that minimizes the total subset and scan cost.

    The probability that two posting lists have the same signature approximates the fraction of
    members they share. Summing ``strangers`` over shingle pairs with equal signatures therefore
    estimates the number of comparisons across all subsets.
    """
    size = F.size("entries").cast("long")

    def add_comparisons(acc: Column, posting: Column) -> Column:
        num_matches = F.size(
            F.filter("entries", lambda x: x.signature == posting.signature)
        )
        return acc + posting.strangers * (num_matches - 1) / 2

    subset_cost = aggregate(
        "entries", SUBSET_COST * size * (size - 1) / 2, add_comparisons
    )
    savings = (
        postings_by_node.filter(size <= MAX_SIZE_BOUNDARY)
        .groupBy(size)
        .agg(F.sum(col("scan_cost") - subset_cost))
        .collect()
    )
    return max(
        range(MAX_SIZE_BOUNDARY + 1),
        key=lambda boundary: sum(
            saving for size, saving in savings if size <= boundary
        ),
    )


def _probe_posting_lists(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that share enough posting lists and pass the size and positional filters.

    At least one side of a pair must have ``scans`` set. Sets in a list's largest component do not
    probe that list, because probes from the other components already find them.
    """
    num_shards = ceil(col("members") / SHARD_MEMBERS)
    posting = struct("node", "component", "size", "place", "witnesses", "in_majority")
    inverted_index = postings.select(
        "list",
        pmod(xxhash64("node"), num_shards).alias("shard"),
        "scans",
        posting.alias("b"),
    )
    probes = (
        postings.filter("NOT in_majority")
        .withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
        .withColumn(
            "scans", explode(expr("if(scans, array(true, false), array(true))"))
        )
        .select("list", "shard", "scans", posting.alias("a"))
    )
    min_overlap = _min_overlap("a.size", "b.size", similarity)
    required_matches = least("a.witnesses", "b.witnesses")
    return (
        probes.join(inverted_index, ["list", "shard", "scans"])
        .filter("a.component != b.component AND (b.in_majority OR a.node < b.node)")
        .filter(min_overlap <= least("a.size", "b.size"))
        .filter(
            min_overlap
            < expr("least(a.size - a.place, b.size - b.place)") + required_matches
        )
        .groupBy(
            expr("least(a.node, b.node) one"), expr("greatest(a.node, b.node) other")
        )
        .agg((F.count("*") >= F.min(required_matches)).alias("met_enough"))
        .filter("met_enough")
        .select("one", "other")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def alias_sets(name: str) -> DataFrame:
        return sets.select(col("node").alias(name), col("packed").alias(f"{name}_set"))

    return (
        pairs.toDF("one", "other")
        .join(alias_sets("one"), "one")
        .join(alias_sets("other"), "other")
        .filter(meets_jaccard_threshold("one_set", "other_set", similarity))
        .select("one", "other")
    )

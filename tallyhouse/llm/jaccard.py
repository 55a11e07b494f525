"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. *Prefilter.* A document can match only if enough of its shingles occur in another text. Most fail this check and
   are excluded from the search. Identical shingle sets are deduplicated.
2. *Group.* Prefix filtering: with shingles ordered by ascending frequency, two matching sets share a prefix shingle.
   A set joins the group of each prefix shingle's *anchor*, a key derived from the minimum id of the sets containing
   it. Near duplicates have few anchors. The smaller set of a matching pair has that shingle in an even shorter
   prefix, making it a *leader* of the group. Groups without a leader, such as those from boilerplate, are dropped.
3. *Search.* Groups are split into blocks of bounded size. Each *tile* of one or two blocks builds an inverted index
   and runs a T-occurrence search (:mod:`tallyhouse.llm.divide_skip`) per set. It returns one row per set, never
   pairs. Comparisons within the largest known cluster of a hot group are skipped.
4. *Merge.* The tiles' local connected components are merged into global ones.

Shingles are identified by 64-bit hashes and whole sets by 128-bit hashes. Barring collisions, the result is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import postings as post
from tallyhouse.llm.arrays import get_lengths, offsets_of, is_run_start
from tallyhouse.llm.batches import unique_column_name, to_utf8_bytes, with_arrow_columns
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.divide_skip import BitmapFilter, InvertedIndex
from tallyhouse.llm.words import WordBatch
from tallyhouse.llm.workspace import Store, workspace
from tallyhouse.operators.rows import join_skewed_lookup
from tallyhouse.session import checkpoint_df

# A set is replicated once per block it is compared with. To limit replication, a group with this many blocks grows
# them, up to this multiple of their usual number of sets, before adding more.
_FEW_BLOCKS, _BLOCK_GROWTH = 8, 16
# Growth factor, per pass over a hot group, for the number of blocks searched against the whole group.
_SCOUT_GROWTH = 4


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and block size limits. Block sizes affect performance, not the result."""

    shingle_words: int = 5
    similarity: float = 0.75
    block_sets: int = 256
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.block_sets, self.block_shingles) < 1
        ):
            raise ValueError(
                "similarity must be above 0 and at most 1, and sizes at least 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The similarity threshold as an integer ratio, so pairs exactly at the threshold avoid rounding errors."""
        return Fraction(self.similarity).limit_denominator(1_000_000).as_integer_ratio()


def jaccard_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links`` for each document.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased. A
    shorter document has one shingle of all its words. Two documents are linked if the Jaccard similarity of their
    sets is at least ``similarity``. ``component_id`` is the minimum id in the document's connected component.

    A null, empty or blank text has an empty set and no links. Every row counts as a document: duplicate rows link
    to each other, and rows with a null id link normally but never supply the component id.

    Finding components skips comparisons between sets that are already connected, but counting links cannot. Minor
    edits of one text (up to 1/14 of its shingles each at a similarity of 0.75) are counted in linear time, while
    each larger edit is searched against all of them, distributed across tiles.
    """
    count_columns = ["n_links"] if count_links else []
    return _run_similarity_join(docs, settings, count_links).select(
        "doc_id", "n_shingles", "component_id", *count_columns
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`jaccard_join` component, with all its columns.

    Rows with the same id and text are deduplicated. Different texts that tie for the minimum id, or that form a
    component with only null ids, are all kept.
    """
    canonical = _run_similarity_join(docs, settings, count_links=False).filter(
        "doc_id <=> component_id"
    )
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    canonical = canonical.select(F.struct("doc_id", "text_id").alias(key_col))
    matched = docs.withColumn(key_col, F.struct(*_document_key_columns())).join(
        canonical, key_col, "left_semi"
    )
    numbered = matched.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return numbered.filter(F.col(row_num_col) == 1).drop(key_col, row_num_col)


def compute_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    texts = [text.lower() for text in texts]
    words = WordBatch(texts)
    hashes, text_indices, _ = words.windows(shingle_words)
    sets = np.split(
        hashes.view(np.int64),
        offsets_of(np.bincount(text_indices, minlength=len(texts)))[1:-1],
    )
    for short_idx in np.flatnonzero(
        (0 < words.counts) & (words.counts < shingle_words)
    ):
        sets[short_idx] = np.array(
            [xxhash.xxh3_64_intdigest(b" ".join(texts[short_idx].split())) - (1 << 63)]
        )
    return [shingles[is_run_start(shingles)] for shingles in map(np.sort, sets)]


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_id"),
    ]


def _run_similarity_join(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    texts = docs.select(*_document_key_columns(), "text")
    with workspace(docs.sparkSession) as store:
        doc_sets = store(
            _prefilter_candidates(
                texts, store(_count_shared_shingles(texts, settings)), settings
            )
        )
        sets = doc_sets.filter("shingles IS NOT NULL").groupBy("digest", "n_shingles")
        sets = sets.agg(
            F.count("*").alias("copies"), F.first("shingles").alias("shingles")
        )
        # Once materialised, these surrogate keys identify sets as reliably as their digests, at half the size.
        sets = store(sets.withColumn("set_id", F.monotonically_increasing_id()))
        members = store(_build_prefix_groups(sets, settings, store))
        if count_links:
            edges = store(_find_links(members, sets, settings, store))
            roots = connected_components(edges.select("node", "root"), store)
            links = edges.groupBy(F.col("node").alias("set_id")).agg(
                F.sum("n_links").alias("n_links")
            )
        else:
            roots, links = _find_components(members, sets, settings, store), None
        return checkpoint_df(
            _build_document_results(
                doc_sets, sets.select("digest", "set_id"), roots, links
            )
        )


def _count_shared_shingles(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return, per ``text_id``, an upper bound on the number of shingles shared with other texts.

    Duplicates of a text in different batches are counted repeatedly, which only makes the prefilter more permissive.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    exchange = post.Exchange(n_bytes // post.BYTES_PER_WORD, post.by_name)

    def build_postings(rows: pa.RecordBatch) -> np.ndarray:
        ids, first_indices = np.unique(rows["text_id"].to_numpy(), return_index=True)
        sets = compute_shingle_sets(
            to_utf8_bytes(rows["text"].take(first_indices)), settings.shingle_words
        )
        return post.create_postings(
            name=np.concatenate(sets), doc=np.repeat(ids, get_lengths(sets))
        )

    def count_shared(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in post.iter_shared_postings(bucket):
            ids, counts = np.unique(postings["doc"], return_counts=True)
            yield pa.record_batch({"text_id": ids, "n_shared": counts})

    chunks = exchange.send_texts(texts.select("text_id", "text"), build_postings)
    partial_counts = exchange.buckets(chunks).applyInArrow(
        count_shared, "text_id long, n_shared long"
    )
    return partial_counts.groupBy("text_id").agg(F.sum("n_shared").alias("n_shared"))


def _prefilter_candidates(
    texts: DataFrame, shared_counts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add each row's set digest and size, plus its shingles if the set could match a different one."""
    numer, denom = settings.ratio

    def compute_set_columns(column: pa.Array, n_shared: pa.Array) -> tuple:
        sets = compute_shingle_sets(to_utf8_bytes(column), settings.shingle_words)
        sizes = get_lengths(sets)
        is_candidate = (sizes > 0) & (
            denom * n_shared.fill_null(0).to_numpy() >= numer * sizes
        )
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        return (
            digests,
            sizes,
            [shingles if keep else None for shingles, keep in zip(sets, is_candidate)],
        )

    schema = "digest binary, n_shingles long, shingles array<long>"
    return with_arrow_columns(
        texts.join(shared_counts, "text_id", "left"),
        compute_set_columns,
        ["text", "n_shared"],
        schema,
    ).drop("text")


def _build_prefix_groups(
    sets: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Return one row per set and prefix ``anchor``.

    ``share`` is the fraction of the set's shingles from that anchor onwards, and ``leads`` flags group leaders.
    """
    numer, denom = settings.ratio
    entries = sets.select(
        "set_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    posting_lists = entries.groupBy("shingle").agg(
        F.count("*").alias("length"), _anchor_key(settings.block_sets)
    )
    shared = join_skewed_lookup(
        entries, posting_lists.filter("length > 1"), ["shingle"]
    ).dropna(subset="length")
    grouped = shared.groupBy("set_id", "n_shingles", "length", "anchor")
    # The entire overlap of two sets lies in the suffix starting at their rarest shared shingle.
    suffix_size = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(F.desc("length"), F.desc("anchor"))
    )
    prefixes = (
        grouped.count()
        .withColumn("onwards", suffix_size)
        .filter(f"{denom} * onwards >= {numer} * n_shingles")
    )
    is_leader = F.expr(
        f"{numer + denom} * max(onwards) >= {2 * numer} * n_shingles AS leads"
    )
    suffix_fraction = F.expr("max(onwards) / n_shingles AS share")
    members = store(
        prefixes.groupBy("set_id", "n_shingles", "anchor").agg(
            is_leader, suffix_fraction
        )
    )
    groups = members.groupBy("anchor").agg(
        F.expr("count(*) > 1 AND bool_or(leads) AS is_led")
    )
    return (
        join_skewed_lookup(members, groups, ["anchor"]).filter("is_led").drop("is_led")
    )


def _anchor_key(block_sets: int) -> Column:
    """Build the grouping key for posting lists. Ideally, only lists of mostly the same sets share a key.

    The key is based on the minimum set id. Unrelated lists can share that id, so lists long enough for a few to fill
    a block are also keyed by their maximum set id, and longer ones by the order of magnitude of their length.
    """
    mid_size_key = f"IF(count(*) BETWEEN {block_sets // _BLOCK_GROWTH} AND {block_sets}, max(set_id), -1)"
    length_bucket = f"greatest(ceil(log(4, count(*) / {block_sets})), 0)"
    return F.expr(f"xxhash64(min(set_id), {mid_size_key}, {length_bucket}) AS anchor")


def _find_links(
    members: DataFrame, sets: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Return (``node``, ``root``) edges with partial ``n_links`` counts that sum to each node's links to other sets."""
    cliques = store(_find_cliques(members, sets, settings, store))
    members = members.withColumn(
        "anchors", F.collect_list("anchor").over(Window.partitionBy("set_id"))
    )
    members = members.join(
        cliques.selectExpr("node AS set_id", "root AS clique"), "set_id", "left"
    )
    sizes = (
        members.dropna(subset="clique")
        .groupBy("anchor", "clique")
        .count()
        .filter("count > 1")
    )
    largest = sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "clique"))["clique"].alias("bulk")
    )
    members = join_skewed_lookup(members, largest, ["anchor"]).withColumn(
        "root", F.coalesce("clique", "set_id")
    )
    members = store(members.withColumn("is_open", F.expr("root IS DISTINCT FROM bulk")))
    return cliques.unionByName(_search(members, sets, settings, _count_links))


def _find_cliques(
    members: DataFrame, sets: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Find sets in hot groups that are guaranteed to match all others with the same ``root``.

    The output schema matches :func:`_find_links`. A set's ``home`` is its largest group, and a home group's ``core``
    is the shingles found in most of its sets. The intersection of two sets is at least the core minus what either
    lacks, and their union is at most the core plus what either adds. They therefore match if neither uses more than
    half the slack allowed by the similarity threshold.
    """
    numer, denom = settings.ratio
    groups = members.groupBy("anchor").agg(
        F.count("*").alias("size"), _num_blocks(F.lit(True), settings).alias("n")
    )
    hot_members = join_skewed_lookup(
        members, groups.filter("n > 1"), ["anchor"]
    ).dropna(subset="size")
    home_groups = store(
        hot_members.groupBy("set_id").agg(
            F.max(F.struct("size", "anchor"))["anchor"].alias("home")
        )
    )
    hot_sets = sets.join(home_groups, "set_id")

    freqs = (
        hot_sets.select("home", F.explode("shingles").alias("shingle"))
        .groupBy("home", "shingle")
        .count()
    )
    freqs = join_skewed_lookup(
        freqs, home_groups.groupBy("home").agg(F.count("*").alias("n_sets")), ["home"]
    )
    # A core is less than twice the average set size in its home group.
    cores = (
        freqs.filter("2 * count > n_sets")
        .groupBy("home")
        .agg(F.collect_list("shingle").alias("core"))
    )

    n_core, n_common = (
        F.array_size(col).cast("long")
        for col in ("core", F.array_intersect("shingles", "core"))
    )
    slack_used = denom * (n_core - n_common) + numer * (F.col("n_shingles") - n_common)
    cliques = join_skewed_lookup(hot_sets, cores, ["home"]).filter(
        2 * slack_used <= (denom - numer) * n_core
    )
    cliques = store(cliques.select("set_id", "home", "copies"))
    totals = cliques.groupBy("home").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("total")
    )
    return join_skewed_lookup(cliques, totals, ["home"]).selectExpr(
        "set_id AS node", "root", "total - copies AS n_links"
    )


def _find_components(
    members: DataFrame, sets: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Find connected components, skipping comparisons between sets already known to be connected.

    One block of each group's leaders, plus the leader with the highest ``share``, is searched against the whole group
    and then removed. This connects most of a large group. Later passes probe with increasingly many blocks of the
    sets outside the largest component, until none remain.
    """
    members = members.withColumns({"root": F.col("set_id"), "is_due": F.col("leads")})
    roots = members.selectExpr("set_id AS node", "root").limit(0)
    n_probes = 1
    while not members.isEmpty():
        blocks = members.groupBy("anchor").agg(
            _num_blocks(F.col("is_due"), settings).alias("n_blocks"),
            F.expr("max(struct(is_due, share, set_id)).set_id AS centre"),
        )
        is_open = F.expr(
            f"is_due AND (set_id = centre OR pmod(xxhash64(set_id, {n_probes}), n_blocks) < {n_probes})"
        )
        members = store(
            join_skewed_lookup(members, blocks, ["anchor"]).withColumn(
                "is_open", is_open
            )
        )
        roots = connected_components(
            roots.union(
                _search(members, sets, settings, _connect_components).drop("n_links")
            ),
            store,
        )

        remaining = members.filter(f"n_blocks > {n_probes} AND NOT is_open").drop(
            "n_blocks", "centre", "is_open", "root"
        )
        remaining = remaining.join(roots.toDF("set_id", "root"), "set_id", "left")
        remaining = remaining.withColumn("root", F.coalesce("root", "set_id"))
        components = remaining.groupBy("anchor", "root").agg(
            F.count("*").alias("size"), F.bool_or("leads").alias("leads")
        )
        largest = components.groupBy("anchor").agg(
            F.max(F.struct("size", "root", "leads")).alias("bulk"),
            F.expr("count(*) > 1 AND bool_or(leads) AS goes_on"),
        )
        needs_search = F.expr("root != bulk.root AND (leads OR bulk.leads)")
        members = (
            join_skewed_lookup(remaining, largest, ["anchor"])
            .filter("goes_on")
            .withColumn("is_due", needs_search)
        )
        members = store(members.drop("bulk", "goes_on"))
        n_probes = n_probes * _SCOUT_GROWTH
    return roots


def _num_blocks(
    counted: Column, settings: JoinSettings, growth: Column | int = 1
) -> Column:
    by_sets = F.count_if(counted) / (settings.block_sets * growth)
    by_shingles = (
        F.sum(F.when(counted, F.col("n_shingles")).otherwise(0))
        / settings.block_shingles
    )
    return F.ceil(F.greatest(by_sets, by_shingles))


def _search(
    members: DataFrame,
    sets: DataFrame,
    settings: JoinSettings,
    search: Callable[[_BlockPair], np.ndarray],
) -> DataFrame:
    """Search each tile for matches between group members that differ in ``root``, where at least one ``is_open``."""
    is_open = F.col("is_open")
    growth = F.expr(
        f"least(greatest(count(*) / {_FEW_BLOCKS * settings.block_sets}, 1), {_BLOCK_GROWTH})"
    )
    block_counts = members.groupBy("anchor").agg(
        F.count("*").alias("n_sets"),
        _num_blocks(is_open, settings, growth).alias("n_open"),
        _num_blocks(~is_open, settings, growth).alias("n_closed"),
    )
    block_expr = "if(is_open, pmod(xxhash64(set_id), n_open), n_open + pmod(xxhash64(set_id), n_closed))"
    tiles = (
        join_skewed_lookup(members, block_counts, ["anchor"])
        .filter("n_sets > 1 AND n_open > 0")
        .withColumn("block", F.expr(block_expr))
        .join(sets.select("set_id", "copies", "shingles"), "set_id")
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, n_open + if(is_open, n_closed, 0) - 1))"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    count_columns = ["copies", "anchors"] if search is _count_links else []
    tiles = tiles.select(
        "anchor", "low", "high", "block", "set_id", "root", "shingles", *count_columns
    )

    def search_tile(rows: pa.Table) -> pa.Table:
        tile = _BlockPair(rows, settings.ratio)
        n_links = search(tile)
        return pa.table(
            {"node": tile.rows["set_id"], "root": tile.roots, "n_links": n_links}
        ).filter(n_links > 0)

    return tiles.groupBy("anchor", "low", "high").applyInArrow(
        search_tile, "node long, root long, n_links long"
    )


class _BlockPair:
    """A tile that indexes its lower block and queries it with the higher one. A single block is self-joined."""

    def __init__(self, rows: pa.Table, ratio: tuple[int, int]):
        # Sort deterministically so that a task retried after executor loss reports the same links.
        self.rows = rows.sort_by([("block", "ascending"), ("set_id", "ascending")])
        self._ratio = ratio
        blocks, low, high = (
            self.rows[name].to_numpy() for name in ("block", "low", "high")
        )
        self.roots = self.rows["root"].to_numpy().copy()
        self.n_indexed = np.count_nonzero(blocks == low)
        self.queries = np.flatnonzero(blocks == high) if self.n_indexed else ()
        self._sets = list(self.rows["shingles"].to_numpy())
        self._sizes = get_lengths(self._sets)
        self._index = (
            InvertedIndex(self._sets[: self.n_indexed]) if len(self.queries) else None
        )
        self._bitmaps = BitmapFilter(self._sets)

    def spare_overlap(self, query: int) -> np.ndarray:
        """Return each earlier indexed set's overlap upper bound minus its required overlap; negative means no match."""
        slack = self._bitmaps.most_overlap(query, self.n_indexed) - self._required(
            query
        )
        slack[query:] = -1
        return slack

    def link(self, query: int, eligible: np.ndarray) -> np.ndarray:
        """Return the ``eligible`` sets that match ``query`` and merge their components under one root."""
        matches = self._index.search(self._sets[query], self._required(query), eligible)
        if len(matches):
            roots_to_merge = np.unique(
                np.append(self.roots[matches], self.roots[query])
            )
            self.roots[np.isin(self.roots, roots_to_merge, kind="sort")] = (
                roots_to_merge[0]
            )
        return matches

    def _required(self, query: int) -> np.ndarray:
        numer, denom = self._ratio
        return -(
            -numer
            * (self._sizes[: self.n_indexed] + self._sizes[query])
            // (numer + denom)
        )


def _connect_components(tile: _BlockPair) -> np.ndarray:
    """Merge components within a tile and return the number of links found per set.

    One link per component is enough, so the best candidate is tried first, then only those still unconnected.
    """
    n_links = np.zeros(len(tile.roots), np.int64)
    for query in tile.queries:
        slack = tile.spare_overlap(query)
        for is_first_try in (True, False):
            eligible = (slack >= 0) & (
                tile.roots[: tile.n_indexed] != tile.roots[query]
            )
            if not eligible.any():
                break
            if is_first_try:
                eligible = (
                    np.arange(tile.n_indexed) == np.where(eligible, slack, -1).argmax()
                )
            matches, slack[eligible] = tile.link(query, eligible), -1
            n_links[matches] += 1
            n_links[query] += len(matches)
    return n_links


def _count_links(tile: _BlockPair) -> np.ndarray:
    """Count links per set in a tile. A pair sharing several groups is counted only under the smallest anchor."""
    anchor = tile.rows["anchor"][0].as_py()
    copies = tile.rows["copies"].to_numpy()
    initial_roots = tile.roots.copy()
    smaller_anchors = [
        [other for other in anchors if other < anchor]
        for anchors in tile.rows["anchors"].to_pylist()
    ]
    sets_by_anchor = defaultdict(list)
    n_links = np.zeros(len(copies), np.int64)
    for set_idx in range(tile.n_indexed):
        for other in smaller_anchors[set_idx]:
            sets_by_anchor[other].append(set_idx)

    for query in tile.queries:
        eligible = (tile.spare_overlap(query) >= 0) & (
            initial_roots[: tile.n_indexed] != initial_roots[query]
        )
        for other in smaller_anchors[query]:
            eligible[sets_by_anchor[other]] = False
        matches = tile.link(query, eligible)
        n_links[matches] += copies[query]
        n_links[query] += copies[matches].sum()
    return n_links


def _build_document_results(
    doc_sets: DataFrame, ids: DataFrame, roots: DataFrame, links: DataFrame | None
) -> DataFrame:
    searched = ids.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    searched = searched if links is None else searched.join(links, "set_id", "left")
    sets = doc_sets.dropna(subset="digest").groupBy("digest")
    sets = sets.agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
    ).join(searched, "digest", "left")
    if links is not None:
        sets = sets.withColumn("n_links", F.expr("copies - 1 + coalesce(n_links, 0)"))
    sets = sets.withColumn(
        "root", F.expr("coalesce(string(root), string(set_id), hex(digest))")
    ).drop("set_id")
    sets = join_skewed_lookup(
        sets,
        sets.groupBy("root").agg(F.min("least_id").alias("component_id")),
        ["root"],
    )

    rows = doc_sets.select("doc_id", "text_id", "n_shingles", "digest")
    non_blank = join_skewed_lookup(
        rows.dropna(subset="digest"),
        sets.drop("root", "least_id", "copies"),
        ["digest"],
    )
    blank = rows.filter("digest IS NULL").withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
    )
    return non_blank.unionByName(blank.select(non_blank.columns))

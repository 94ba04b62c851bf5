"""Link documents whose word-shingle sets overlap, by a dual walk down a signature tree.

Where many sets share a rare shingle, they are gathered in nodes; any other set
is a node of its own.  A node holds the OR of its sets' token bitmaps and the
range of their sizes, which bound how much any of its sets can overlap with any
set of another node.  Only node pairs that share a shingle they cannot miss are
visited.  Where the bound of a pair is high enough, the walk goes down to its
sets, which have larger bitmaps of their own.  The sets that may still be linked
form small groups, and only there are shingles compared, each set's once.

Two sets with Jaccard similarity t or more share a token among the first
``n - ceil(t n) + 1`` of each in any common order, so no link is lost.  The order
puts shingles that many documents have last; the count behind it only has to be
good, not exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from payflow.llm.rows import ROW_KEY, from_files, with_row_key
from payflow.llm.shingles import mixed, shingle_sets
from payflow.operators.graph import connected_components
from payflow.sources.scratch import Scratch

BITS = 4096  # of a node's token bitmap
BITS_PER_TOKEN = 4  # of a set's own bitmap, at least
COMMON_TOKENS = 200_000  # most frequent shingles that every task knows
TEXTS = 2000  # whose shingles a task holds at a time
LEAF_FROM = 32  # sets that share a token, from which on they share leaves
LEAF_TOKENS = 1 << 15  # shingles in such a leaf, about
VISITORS = 1000  # nodes whose sets a task compares with those of one node
GROUP_TOKENS = 1 << 21  # shingles that a task compares at a time, about
CELLS = 1 << 24  # bytes of bitmaps that are compared at a time
BROADCAST_ROWS = 1_000_000  # row keys of 8 bytes

SETS = f"{ROW_KEY} long, doc_id long, n_shingles long, set_id long, token long, uses long"


def _set_id(tokens: np.ndarray) -> int:
    return int(mixed(tokens + np.uint64(len(tokens))).sum().view(np.int64)) if len(tokens) else 0


def _sets_and_uses(words: int):
    """Rows of ``SETS``: one per document, and one per shingle that several of a few thousand documents have."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (part.iloc[at:at + TEXTS] for part in batches for at in range(0, len(part), TEXTS)):
            sets = list(shingle_sets(batch["text"], words))
            found = pd.DataFrame({ROW_KEY: batch[ROW_KEY], "doc_id": batch["doc_id"].astype("Int64"),
                                  "n_shingles": list(map(len, sets)), "set_id": list(map(_set_id, sets))})
            yield found.assign(token=pd.array([None] * len(found), "Int64"), uses=pd.array([None] * len(found), "Int64"))
            distinct = {s[0].tobytes() + s[-1].tobytes(): s for s in sets if len(s)}
            tokens, uses = np.unique(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]), return_counts=True)
            again = uses > 1
            empty = pd.array([None] * int(again.sum()), "Int64")
            yield pd.DataFrame({ROW_KEY: empty, "doc_id": empty, "n_shingles": empty, "set_id": empty,
                                "token": tokens[again].view(np.int64), "uses": uses[again]})

    return read


def _first_tokens(words: int, threshold: Fraction, common: np.ndarray, uses: np.ndarray):
    """``token, set_id, n``: the tokens of which similar sets share one, once per set and task."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            tokens, ids, sizes = [np.zeros(0, np.uint64)], [], []
            for own in shingle_sets(batch["text"], words):
                if not len(own) or (set_id := _set_id(own)) in seen:
                    continue
                seen.add(set_id)
                size, length = len(own), len(own) - -(-threshold.numerator * len(own) // threshold.denominator) + 1
                if len(common):
                    at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    rank = np.where(common[at] == own, uses[at], 0)
                    own = own[np.argsort(rank, kind="stable")]
                tokens.append(own[:length])
                ids.append(np.full(length, set_id))
                sizes.append(np.full(length, size))
            yield pd.DataFrame({"token": np.concatenate(tokens).view(np.int64),
                                "set_id": np.concatenate([np.zeros(0, np.int64), *ids]),
                                "n": np.concatenate([np.zeros(0, np.int64), *sizes])})

    return read


def _contents(words: int):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], words))
            yield pd.DataFrame({"set_id": list(map(_set_id, sets)), "tokens": [s.tobytes() for s in sets]})

    return read


def _bitmaps(words: int):
    """``set_id, n, lost, bits, node_lost, node_bits``: a set's token bitmaps and how many tokens share a bit with another.

    The first bitmap grows with the set, the second is the same size for all.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own in shingle_sets(batch["text"], words):
                row = [_set_id(own), len(own)]
                for size in (max(64, 1 << (BITS_PER_TOKEN * len(own) - 1).bit_length()), BITS):
                    bits = np.zeros(size, bool)
                    bits[own % np.uint64(size)] = True
                    row += [len(own) - int(bits.sum()), np.packbits(bits).tobytes()]
                rows.append(row)
            yield pd.DataFrame(rows, columns=["set_id", "n", "lost", "bits", "node_lost", "node_bits"])

    return read


def _folded(bitmaps: np.ndarray, size: int) -> np.ndarray:
    """Rows of bitmaps as smaller ones of ``size`` bytes over the same tokens."""
    return np.bitwise_or.reduce(bitmaps.reshape(len(bitmaps), -1, size), axis=1)


@F.pandas_udf(BinaryType())
def _union(bitmaps: pd.Series) -> pd.Series:
    return pd.Series([np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in own]).tobytes() for own in bitmaps])


def _can_link(threshold: float):
    @F.pandas_udf("boolean")
    def bound(a: pd.Series, b: pd.Series, lost: pd.Series, sizes: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        both = np.frombuffer(b"".join(a), np.uint8) & np.frombuffer(b"".join(b), np.uint8)
        overlap = np.bitwise_count(both).reshape(len(a), -1).sum(axis=1) + lost.to_numpy()
        return pd.Series(overlap >= threshold / (1 + threshold) * sizes.to_numpy() - 1e-6)

    return bound


def _two_can_link(threshold: float):
    """As ``_can_link``, for pairs of single sets with bitmaps of any size; of two sizes, the smaller one's loss counts."""
    @F.pandas_udf("boolean")
    def bound(a: pd.Series, b: pd.Series, lost_a: pd.Series, lost_b: pd.Series, sizes: pd.Series) -> pd.Series:
        fits = []
        for one, other, lost_one, lost_other, size in zip(a, b, lost_a, lost_b, sizes, strict=True):
            least = min(len(one), len(other))
            both = _folded(np.frombuffer(one, np.uint8)[None], least) & _folded(np.frombuffer(other, np.uint8)[None], least)
            lost = lost_one if len(one) == least else lost_other
            fits.append(int(np.bitwise_count(both).sum()) + lost >= threshold / (1 + threshold) * size - 1e-6)
        return pd.Series(fits, dtype=bool)

    return bound


def _may_link(threshold: float):
    """``a, b``: pairs that connect all sets of a node and its visitors that their bitmaps and sizes let link."""
    def compare(hosts: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        group, links = np.arange(len(hosts) + len(visitors)), []
        ids = np.concatenate([hosts["set_id"], visitors["set_id"]]).astype(np.int64)
        own = {size: np.flatnonzero(hosts["bits"].str.len() == size) for size in hosts["bits"].str.len().unique()}
        for size, guests in visitors.reset_index(drop=True).groupby(visitors["bits"].str.len().to_numpy()):
            there = np.frombuffer(b"".join(guests["bits"]), np.uint8).reshape(len(guests), size)
            for own_size, rows in own.items():
                least = min(size, own_size)
                here = np.frombuffer(b"".join(hosts["bits"].iloc[rows]), np.uint8).reshape(len(rows), own_size)
                here, there_too = _folded(here, least), _folded(there, least)
                lost, n = guests["lost"].to_numpy(), guests["n"].to_numpy()
                step = max(1, CELLS // here.size)
                for at in range(0, len(guests), step):
                    both = np.bitwise_count(there_too[at:at + step, None] & here[None]).sum(axis=2, dtype=np.int64)
                    extra = hosts["lost"].to_numpy()[rows][None] if own_size <= size else lost[at:at + step, None]
                    m, k = n[at:at + step, None], hosts["n"].to_numpy()[rows][None]
                    fits = (both + extra >= threshold / (1 + threshold) * (m + k) - 1e-6) & (np.minimum(m, k) >= threshold * np.maximum(m, k) - 1e-6)
                    for guest in np.flatnonzero(fits.any(axis=1)):
                        place = len(hosts) + int(guests.index[at + guest])
                        near = rows[fits[guest]]
                        near = near[ids[near] != ids[place]]
                        groups, first = np.unique(group[near], return_index=True)
                        new = groups != group[place]
                        links += [(ids[place], ids[near[f]]) for f in first[new]]
                        if new.any():
                            group[np.isin(group, groups)] = group[place]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return compare


def _links(threshold: Fraction):
    """``a, b``: links that connect what the sets of a group connect, at most one per set."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = sorted(((np.frombuffer(tokens, np.uint64), set_id) for set_id, tokens in zip(rows["set_id"], rows["tokens"], strict=True)),
                      key=lambda own: len(own[0]))
        known, uses = np.unique(np.concatenate([own for own, _ in sets]), return_counts=True)
        root, links = list(range(len(sets))), []

        def find(place: int) -> int:
            while root[place] != place:
                root[place] = place = root[root[place]]
            return place

        holders: dict[int, dict[int, list[int]]] = {}  # sets by their first tokens and connected group
        for place, (own, set_id) in enumerate(sets):
            needed, tried = -(-threshold.numerator * len(own) // threshold.denominator), set()
            rare_first = own[np.argsort(uses[np.searchsorted(known, own)], kind="stable")]
            groups = [holders.setdefault(token, {}) for token in rare_first[:len(own) - needed + 1].tolist()]
            for others in groups:
                for group, members in others.items():
                    for other in members:
                        if find(group) == find(place):
                            break
                        theirs = sets[other][0]
                        if other in tried or len(theirs) < needed:
                            continue
                        tried.add(other)
                        overlap = len(np.intersect1d(own, theirs, assume_unique=True))
                        if threshold.denominator * overlap >= threshold.numerator * (len(own) + len(theirs) - overlap):
                            links.append((sets[other][1], set_id))
                            root[find(other)] = find(place)
            mine = find(place)
            for others in groups:
                others.setdefault(mine, []).append(place)
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return compare


def meeting_nodes(visits: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: nodes that share a first token, without pairs of single sets that cannot be linked.

    ``visits`` has the first tokens of every ``leaf`` and, for a single set, its
    size ``n``.  Beyond their first tokens, two sets share at most what the larger
    one has left, so sets that have only a passage in common end here, before
    anything larger than a number is made of them.
    """
    n_a, n_b = F.coalesce("n_a", "n_b", F.lit(0)), F.coalesce("n_b", "n_a", F.lit(0))
    left = F.ceil(threshold * F.greatest(n_a, n_b) - 1e-6) - 1
    enough = F.col("tokens") + left >= threshold / (1 + threshold) * (n_a + n_b) - 1e-6
    return (visits.select("token", F.col("leaf").alias("a"), F.col("n").alias("n_a"))
            .join(visits.select("token", F.col("leaf").alias("b"), F.col("n").alias("n_b")), "token")
            .filter((F.col("a") < F.col("b")) & (F.least(n_a, n_b) >= threshold * F.greatest(n_a, n_b) - 1e-6))
            .groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("tokens"))
            .filter(F.col("n_a").isNull() | F.col("n_b").isNull() | enough).select("a", "b"))


def similar_documents(documents: DataFrame, words: int = 4, similarity: str = "0.85") -> DataFrame:
    """The component of every document under links of at least this Jaccard similarity.

    One row per row of ``documents``: ``__row_key, doc_id, n_shingles,
    component_id`` (the smallest ``doc_id`` that links reach, itself included)
    and ``component_row``, the row that stands for the component.  A text with
    fewer words than a shingle is one shingle as a whole.  A document without
    words is linked with nothing; a NULL id never names a component others
    reach.  Repeated ids and equal rows are documents of their own.
    """
    spark, threshold = documents.sparkSession, Fraction(similarity)
    scratch = Scratch(spark, "similar-documents")
    texts = with_row_key(documents.select("doc_id", "text"))
    found = scratch.save(texts.mapInPandas(_sets_and_uses(words), SETS))
    rows = found.filter("token is null").select(ROW_KEY, "doc_id", "n_shingles", "set_id")
    common = (found.filter("token is not null").groupBy("token").agg(F.sum("uses").alias("uses")).filter("uses > 3")
              .sort(F.desc("uses"), "token").limit(COMMON_TOKENS).toPandas())
    order = np.argsort(common["token"].to_numpy(np.int64).view(np.uint64))
    known = common["token"].to_numpy(np.int64).view(np.uint64)[order], common["uses"].to_numpy(np.int64)[order]

    token = Window.partitionBy("token")
    shared = (texts.select("text").mapInPandas(_first_tokens(words, threshold, *known), "token long, set_id long, n long")
              .withColumn("least", F.min("set_id").over(token)).withColumn("most", F.max("set_id").over(token))
              .withColumn("sets", F.count(F.lit(1)).over(token)).filter("least < most"))
    shared = scratch.save(shared.select("token", "set_id", "n", "sets").distinct())
    homes = shared.groupBy("set_id").agg(F.max(F.struct("sets", "token"))["token"].alias("home"), F.first("n").alias("n"))
    home = Window.partitionBy("home")
    part = F.pmod(F.xxhash64("set_id"), F.ceil(F.sum("n").over(home) / LEAF_TOKENS))
    alone = F.count(F.lit(1)).over(home) < LEAF_FROM
    members = scratch.save(homes.select("set_id", alone.alias("alone"), F.when(alone, F.col("set_id")).otherwise(F.xxhash64("home", part)).alias("leaf")))

    visits = shared.join(members, "set_id").select("token", "leaf", F.when(F.col("alone"), F.col("n")).alias("n")).distinct()
    t = float(threshold)
    pairs = scratch.save(meeting_nodes(visits, t))
    visited = pairs.select(F.explode(F.array("a", "b")).alias("leaf")).distinct()
    members = scratch.save(members.filter("alone").join(visited, "leaf", "left_semi").select("set_id", "leaf")
                           .union(members.filter("not alone").select("set_id", "leaf")))

    def texts_of(set_ids: DataFrame) -> DataFrame:
        """One text for each of these sets."""
        chosen = scratch.save(rows.join(set_ids, "set_id", "left_semi").groupBy("set_id").agg(F.min(ROW_KEY).alias(ROW_KEY)))
        chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen
        return texts.join(chosen, ROW_KEY, "left_semi").select("text")

    sets = scratch.save(texts_of(members).mapInPandas(_bitmaps(words), "set_id long, n int, lost int, bits binary, node_lost int, node_bits binary")
                        .join(members, "set_id"))
    nodes = scratch.save(sets.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("sets"), F.min("n").alias("least"), F.max("n").alias("most"), F.max("node_lost").alias("lost"),
        F.collect_list("node_bits").alias("bits")).withColumn("bits", _union("bits")))
    near = (F.col("most_a") >= t * F.col("least_b") - 1e-6) & (F.col("most_b") >= t * F.col("least_a") - 1e-6)

    def of_both(pairs: DataFrame, *columns: str) -> DataFrame:
        for x in "ab":
            pairs = pairs.join(nodes.select(F.col("leaf").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns)), x)
        return pairs

    pairs = of_both(of_both(pairs, "sets", "least", "most").filter(near), "lost", "bits")
    pairs = scratch.save(pairs.filter(_can_link(t)("bits_a", "bits_b", F.greatest("lost_a", "lost_b"), F.col("least_a") + F.col("least_b")))
                         .select(F.when(F.col("sets_a") >= F.col("sets_b"), F.col("a")).otherwise(F.col("b")).alias("host"),
                                 F.when(F.col("sets_a") >= F.col("sets_b"), F.col("b")).otherwise(F.col("a")).alias("visitor"),
                                 F.greatest("sets_a", "sets_b").alias("sets"))
                         .union(nodes.filter("sets > 1").select("leaf", "leaf", "sets")))

    # Down to the sets: those of a node meet those of its visitors, which are dealt over several tasks if they are many.
    bitmaps, single = sets.drop("node_lost", "node_bits"), pairs.filter("sets = 1").select("host", "visitor")
    for node, x in (("host", "a"), ("visitor", "b")):
        single = single.join(bitmaps.select(F.col("leaf").alias(node), *(F.col(c).alias(f"{c}_{x}") for c in ("set_id", "n", "lost", "bits"))), node)
    single = single.filter(_two_can_link(t)("bits_a", "bits_b", "lost_a", "lost_b", F.col("n_a") + F.col("n_b")))
    pairs = pairs.filter("sets > 1")
    parts = pairs.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / VISITORS).alias("parts"))
    hosts = (parts.select("host", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
             .join(bitmaps.withColumnRenamed("leaf", "host"), "host"))
    visitors = (pairs.join(parts, "host").withColumn("part", F.pmod(F.xxhash64("visitor"), "parts")).select("host", "part", "visitor")
                .join(bitmaps.withColumnRenamed("leaf", "visitor"), "visitor")
                .select(*(F.col(c).alias(c) for c in ("host", "part", "set_id", "n", "lost", "bits"))))
    met = hosts.groupBy("host", "part").cogroup(visitors.groupBy("host", "part")).applyInPandas(_may_link(t), "a long, b long")
    edges = scratch.save(met.union(single.select("set_id_a", "set_id_b")))
    groups = connected_components(edges).join(sets.select("set_id", "n"), F.col("node") == F.col("set_id")).select("set_id", "component", "n")

    # A group with more shingles than a task holds is cut into blocks, and every two blocks meet.
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("blocks"))
    groups = scratch.save(groups.join(blocks, "component").select("set_id", "component", "blocks", F.pmod(F.xxhash64("set_id"), "blocks").alias("block")))
    meeting = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, "block").alias("first"), F.greatest(other, "block").alias("second")))).alias("meeting")
    contents = texts_of(groups).mapInPandas(_contents(words), "set_id long, tokens binary").join(groups, "set_id")
    links = scratch.save(contents.select("component", meeting, "set_id", "tokens").groupBy("component", "meeting")
                         .applyInPandas(_links(threshold), "a long, b long"))
    components = connected_components(links)

    placed = (rows.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("class", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))))
    first = placed.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))[ROW_KEY].alias("first_row"))
    return (placed.join(first, "class", "left")
            .select(ROW_KEY, "doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id"),
                    F.coalesce("first_row", ROW_KEY).alias("component_row")))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with only one document of each group of similar ones, the one with the smallest id.

    Similar are those with a Jaccard similarity of 0.8 or more over five-word shingles.
    """
    documents = from_files(documents)
    others = Scratch(documents.sparkSession, "copies").save(
        similar_documents(documents, words=5, similarity="0.8").filter(F.col(ROW_KEY) != F.col("component_row")).select(ROW_KEY))
    # Keys of copies travel to the texts, which are many times larger.
    others = F.broadcast(others) if others.count() <= BROADCAST_ROWS else others
    return with_row_key(documents).join(others, ROW_KEY, "left_anti").select(*documents.columns)

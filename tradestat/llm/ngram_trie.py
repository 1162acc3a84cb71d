"""Score texts with a language model of words, pairs and triples counted over the whole corpus.

The model is a trie of three levels: words, for each word its successors, and for each pair the words
after it.  A level holds successors in order, 32 bits each, one byte for each quantised smoothed
probability and one for the weight of shorter contexts after it, and the places where each node's
successors start, an ascending sequence in Elias-Fano form.  A successor is found by binary search among
those of its context only.

The model grows with the corpus, so no machine holds all of it.  Documents are read once and
packed into blocks.  A block sends each part of the trie its distinct words, pairs and triples; the
part adds up the training counts from all blocks, builds its levels in mapped files, and
answers with numbers for each of them.  With these the block's texts are scored.

Words are known by 64-bit hashes.  Successors take 32 bits of them after a word and 24 after a pair, where few words
compete; a chance match there has the probability of a single rare word.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.session import work_root

TOKENS_IN_BLOCK = 1_000_000
TOKENS_IN_PART = 4_000_000
START, END = 0, 1  # stand for hashes before the first word and after the last one
STEP = 0.075  # quantisation of probabilities: step of their natural logarithm
FREQUENT = 256  # contexts with more than one in so many tokens are spread over all parts
# Weight of the next shorter context: this much in the long run, more after rare contexts.
LEAST_WEIGHT, RARE = 0.3, 30.0


class EliasFano:
    """An ascending sequence of numbers: low bits as they are, high bits as gaps in a bit string."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.int64)
        top = int(values[-1]) + 1 if len(values) else 1
        self.low_bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        low = values & ((1 << self.low_bits) - 1)
        self.low = low.astype(np.min_scalar_type((1 << self.low_bits) - 1))
        marks = np.zeros(len(values) + (top >> self.low_bits) + 1, np.uint8)
        marks[(values >> self.low_bits) + np.arange(len(values))] = 1
        self.high = np.packbits(marks)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)))

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, places, "right") - 1
        ones = np.cumsum(np.unpackbits(self.high[byte][:, None], axis=1), axis=1)
        bit = (ones <= (places - self.before[byte])[:, None]).sum(axis=1)
        return ((byte * 8 + bit - places) << self.low_bits) | self.low[places]


def mapped(values: np.ndarray) -> np.ndarray:
    """The values in a file of their own, which is gone as soon as they are no longer used."""
    if not len(values):
        return values
    file = tempfile.TemporaryFile()
    values.tofile(file)
    file.flush()
    return np.memmap(file, values.dtype, "r", shape=values.shape)


def shorter_weight(counts: np.ndarray) -> np.ndarray:
    """Share of the next shorter context in the probabilities after contexts that occur so often."""
    return np.where(counts > 0, LEAST_WEIGHT + (1 - LEAST_WEIGHT) * RARE / (counts + RARE), 1.0)


class Level:
    """Successors of each node of the level above, with their smoothed probabilities."""

    def __init__(self, parents: np.ndarray, successors: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> None:
        """Successors may repeat; their counts add up.  ``totals`` are the counts of the nodes above."""
        nodes, place = np.unique((parents.astype(np.uint64) << np.uint64(32)) | successors, return_inverse=True)
        self.counts = np.bincount(place, counts, len(nodes))
        above = (nodes >> np.uint64(32)).astype(np.int64)
        self.successors = mapped(nodes.astype(np.uint32))
        self.codes = mapped(quantised((1 - shorter_weight(totals[above])) * self.counts / totals[above]))
        self.weights = mapped(np.rint(shorter_weight(self.counts) * 255).astype(np.uint8))
        self.starts = EliasFano(np.searchsorted(nodes, np.arange(len(totals) + 1, dtype=np.uint64) << np.uint64(32)))

    def find(self, parents: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The node of each successor, -1 if there is none."""
        if not len(self.successors):
            return np.full(len(parents), -1)
        above = np.maximum(parents, 0)
        low, stop = self.starts[above], self.starts[above + 1]
        high = stop.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.successors[np.minimum(middle, len(self.successors) - 1)] < successors)
            low = np.where(less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        node = np.minimum(low, len(self.successors) - 1)
        return np.where((parents >= 0) & (low < stop) & (self.successors[node] == successors), node, -1)


def at(values: np.ndarray, nodes: np.ndarray, missing: int) -> np.ndarray:
    return np.where(nodes >= 0, values[nodes], missing).astype(np.uint8) if len(values) else np.full(len(nodes), missing, np.uint8)


def quantised(probabilities: np.ndarray) -> np.ndarray:
    """One byte for each probability: 0 for none, else its negative logarithm in steps."""
    steps = np.rint(-np.log(np.where(probabilities > 0, probabilities, 1)) / STEP)
    return np.where(probabilities > 0, np.minimum(1 + steps, 255), 0).astype(np.uint8)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, np.exp((1 - codes.astype(float)) * STEP), 0.0)


def packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, compressed: small numbers take little room so."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _block(rows: list[tuple[object, bool, list[int]]], words: dict[bytes, int]) -> dict[str, object]:
    lengths = np.array([len(t) for *_, t in rows], np.int32)
    hashes = np.array([START, END, *(xxhash.xxh64_intdigest(w) for w in list(words)[2:])], np.uint64)
    order = np.argsort(hashes)
    return {
        "ids": pd.array([i for i, *_ in rows], dtype="Int64").to_numpy(dtype=object, na_value=None).tolist(),
        "training": np.array([t for _, t, _ in rows], np.uint8).tobytes(),
        "lengths": packed(lengths),
        "words": packed(np.diff(hashes[order], prepend=np.uint64(0))),
        "word_order": packed(order.astype(np.uint32)),
        "tokens": packed(np.fromiter((t for *_, ts in rows for t in ts), np.uint32, int(lengths.sum()))),
        "number": int(lengths.sum()),
    }


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as numbers of the block's distinct words."""
    number = TaskContext.get().partitionId() << 32
    rows: list = []
    size = 0

    def fresh() -> defaultdict:
        words: defaultdict = defaultdict()
        words.default_factory = words.__len__  # a new word gets the next number
        words[None], words[b""]  # the start and the end
        return words

    words = fresh()
    for batch in batches:
        for key, training, text in zip(batch["id"], batch["training"], batch["text"]):
            tokens = list(map(words.__getitem__, (text or "").encode("utf-8", "surrogatepass").lower().split()))
            rows.append((None if pd.isna(key) else int(key), bool(training), [*tokens, END]))
            size += len(tokens) + 1
            if size >= TOKENS_IN_BLOCK:
                yield pd.DataFrame([{"block": number} | _block(rows, words)])
                rows, size, words, number = [], 0, fresh(), number + 1
    if rows:
        yield pd.DataFrame([{"block": number} | _block(rows, words)])


def _hashes(block: pd.Series) -> np.ndarray:
    """Hashes of the block's words in ascending order, so the start and the end come first."""
    return np.cumsum(unpacked(block["words"], np.uint64), dtype=np.uint64)


def _tokens(block: pd.Series) -> np.ndarray:
    """The block's tokens as places of their words in the order of hashes."""
    order = unpacked(block["word_order"], np.uint32)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return place[unpacked(block["tokens"], np.uint32)]


def _frequent_places(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each word's place among the frequent ones, -1 for all others."""
    return np.where(np.isin(hashes, frequent), np.searchsorted(frequent, hashes), -1).astype(np.int32)


class Questions:
    """A block's distinct words, pairs and triples, in the order in which parts of the trie are asked for them."""

    def __init__(self, block: pd.Series, word_part: np.ndarray, frequent: np.ndarray, parts: int) -> None:
        """``word_part`` and ``frequent`` give each word's part and its place among frequent words, or -1."""
        self.tokens = _tokens(block)
        self.lengths = unpacked(block["lengths"], np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths
        training = np.repeat(np.frombuffer(block["training"], np.uint8), self.lengths)
        number = len(word_part)
        self.word_counts = np.bincount(self.tokens, training, number).astype(np.int64)
        self.before = np.concatenate((np.array([START], np.int32), self.tokens[:-1]))
        self.before[self.starts] = START
        pairs, places = np.unique(self.before.astype(np.int64) * number + self.tokens, return_inverse=True)
        self.pair_of_token = places.astype(np.int32)
        self.pair_counts = np.bincount(places, training, len(pairs)).astype(np.int32)
        # A text's first token has no pair before it.
        self.later = np.delete(np.arange(len(self.tokens), dtype=np.int32), self.starts)
        triples, places = np.unique(
            self.pair_of_token[self.later - 1].astype(np.int64) * number + self.tokens[self.later], return_inverse=True
        )
        self.triple_of_later = places.astype(np.int32)
        self.triple_counts = np.bincount(places, training[self.later], len(triples)).astype(np.int32)
        del places, training

        # Words go to parts by hash, pairs to the part of their first word, triples to that of their pair.
        # Pairs of a frequent first word are spread over all parts by their second one.
        first, self.second, self.third = pairs // number, (pairs % number).astype(np.int32), (triples % number).astype(np.int32)
        pair_part = np.where(frequent[first] >= 0, word_part[self.second], word_part[first])
        # Frequent words come first in each part, then its own words.
        slot = np.where(frequent >= 0, frequent - len(frequent), np.arange(number))[first]
        self.pair_order = np.lexsort((slot, pair_part))
        self.slots = slot[self.pair_order]
        place = np.empty(len(pairs), np.int32)
        place[self.pair_order] = np.arange(len(pairs), dtype=np.int32)
        pair_of_triple = place[triples // number]
        self.triple_order = np.argsort(pair_of_triple, kind="stable")
        self.triple_sizes = np.bincount(pair_of_triple, minlength=len(pairs)).astype(np.int32)
        self.word_ends = np.cumsum(np.bincount(word_part, minlength=parts))
        self.pair_ends = np.cumsum(np.bincount(pair_part, minlength=parts))
        self.triple_ends = np.concatenate(([0], np.cumsum(self.triple_sizes)))[self.pair_ends]

    def of_part(self, part: int) -> list[slice]:
        """Where the part's words, pairs and triples are in their orders."""
        ends = (self.word_ends, self.pair_ends, self.triple_ends)
        return [slice(e[part - 1] if part else 0, e[part]) for e in ends]


def _ask(blocks: DataFrame, parts: int, frequent: np.ndarray) -> DataFrame:
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                hashes = _hashes(block)
                places = _frequent_places(hashes, frequent)
                asked = Questions(block, ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), places, parts)
                short = (hashes >> np.uint64(16)).astype(np.uint32)
                rows = []
                for part in range(parts):
                    words, of_pairs, of_triples = asked.of_part(part)
                    pairs, triples = asked.pair_order[of_pairs], asked.triple_order[of_triples]
                    slots = asked.slots[of_pairs]
                    slots = np.where(slots < 0, slots + len(hashes), slots - words.start + len(frequent))
                    values = (
                        np.diff(hashes[words], prepend=np.uint64(0)),
                        asked.word_counts[words],
                        np.bincount(slots, minlength=len(frequent) + words.stop - words.start).astype(np.int32),
                        short[asked.second[pairs]],
                        asked.pair_counts[pairs],
                        asked.triple_sizes[of_pairs],
                        short[asked.third[triples]] & np.uint32(2**24 - 1),
                        asked.triple_counts[triples],
                    )
                    rows.append((block["block"], part, *(packed(v) for v in values)))
                yield pd.DataFrame(rows, columns=["block", "part", *ASKED])

    return blocks.mapInPandas(of_batches, "block long, part int, " + ", ".join(f"{c} binary" for c in ASKED))


ASKED = {
    "words": np.uint64,
    "word_counts": np.int64,
    "pair_sizes": np.int32,
    "successors": np.uint32,
    "pair_counts": np.int32,
    "triple_sizes": np.int32,
    "thirds": np.uint32,
    "triple_counts": np.int32,
}
ANSWERED = "word_totals binary, frequent binary, pair_codes binary, pair_weights binary, triple_codes binary, vocabulary long, tokens long"


def _level(parents: list[np.ndarray], successors: list[np.ndarray], counts: list[np.ndarray], totals: np.ndarray) -> Level:
    """A level of what occurs in training texts."""
    seen = [c > 0 for c in counts]
    return Level(*(np.concatenate([v[s] for v, s in zip(values, seen)]) for values in (parents, successors, counts)), totals)


def _answer(asked: pd.DataFrame, frequent: np.ndarray, frequent_totals: np.ndarray) -> pd.DataFrame:
    """Totals and probabilities over all blocks, for each block in the order in which it asked."""

    def column(name: str) -> list[np.ndarray]:
        return [unpacked(v, ASKED[name]) for v in asked[name]]

    hashes = [np.cumsum(w, dtype=np.uint64) for w in column("words")]
    words, place = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(place, np.concatenate(column("word_counts")), len(words)).astype(np.int64)
    often = len(frequent_totals)
    places = [np.searchsorted(words, w).astype(np.int32) for w in hashes]
    of_words = [(packed(totals[p]), packed(_frequent_places(w, frequent))) for p, w in zip(places, hashes)]
    # Each level's questions are unpacked when their turn comes and let go after it.
    above = [
        np.repeat(np.concatenate((np.arange(often, dtype=np.int32), often + p)), n) for p, n in zip(places, column("pair_sizes"))
    ]
    del hashes, place, places
    successors = column("successors")
    pairs = _level(above, successors, column("pair_counts"), np.concatenate((frequent_totals, totals)))
    found = [pairs.find(c, s).astype(np.int32) for c, s in zip(above, successors)]
    of_pairs = [(packed(at(pairs.codes, f, 0)), packed(at(pairs.weights, f, 255))) for f in found]
    above = [np.repeat(f, n) for f, n in zip(found, column("triple_sizes"))]
    del found
    successors = column("thirds")
    triples = _level(above, successors, column("triple_counts"), pairs.counts)
    of_triples = [packed(at(triples.codes, triples.find(b, t), 0)) for b, t in zip(above, successors)]
    sizes = int((totals > 0).sum()), int(totals.sum())
    rows = [
        (block, part, *w, *p, t, *sizes)
        for block, part, w, p, t in zip(asked["block"], asked["part"], of_words, of_pairs, of_triples)
    ]
    return pd.DataFrame(rows, columns=["block", "part", *(c.split()[0] for c in ANSWERED.split(", "))])


def _scores(block: pd.Series, answers: list, parts: int) -> pd.DataFrame:
    answers = sorted(answers, key=lambda a: a["part"])
    totals = [unpacked(a["word_totals"], np.int64) for a in answers]
    count = np.concatenate(totals)
    word_part = np.repeat([a["part"] for a in answers], [len(t) for t in totals])
    asked = Questions(block, word_part, np.concatenate([unpacked(a["frequent"], np.int32) for a in answers]), parts)
    pair, weight = np.zeros(len(asked.pair_order)), np.ones(len(asked.pair_order))
    triple = np.zeros(len(asked.triple_order))
    for answer in answers:
        _, pairs, triples = asked.of_part(answer["part"])
        pair[asked.pair_order[pairs]] = restored(unpacked(answer["pair_codes"], np.uint8))
        weight[asked.pair_order[pairs]] = unpacked(answer["pair_weights"], np.uint8) / 255
        triple[asked.triple_order[triples]] = restored(unpacked(answer["triple_codes"], np.uint8))
    vocabulary, tokens = (sum(a[k] for a in answers) for k in ("vocabulary", "tokens"))
    # A text starts as often as one ends.
    after = np.where(np.arange(len(count)) == START, count[END], count)[asked.before]
    plain = (count[asked.tokens] + 1) / (tokens + vocabulary + 1)
    likely = pair[asked.pair_of_token] + shorter_weight(after) * plain
    likely[asked.later] = triple[asked.triple_of_later] + weight[asked.pair_of_token[asked.later - 1]] * likely[asked.later]
    return pd.DataFrame(
        {
            "id": pd.array(block["ids"], dtype="Int64"),
            "n_tokens": asked.lengths.astype(np.int64),
            "n_known": np.add.reduceat((count[asked.tokens] > 0).astype(np.int64), asked.starts),
            "train_tokens": tokens,
            "base_score": np.add.reduceat(np.log10(plain), asked.starts),
            "score": np.add.reduceat(np.log10(np.minimum(likely, 1.0)), asked.starts),
        }
    )


def score_documents(
    documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The model learns from the rows where ``training`` holds.  Letters A-Z are lowered; tokens are runs of anything
    but ASCII white space, then one for the end.  ``n_known`` counts tokens that occur in training texts, which
    have ``train_tokens`` in all.  Scores are log10 probabilities of the whole text: ``base_score`` from
    word frequencies with one added to each, ``score`` from the two words before as well.  A null text counts
    as empty and has its end only.

    Memory depends on the sizes of blocks and parts, not on the table.  Very frequent contexts are
    spread over all parts by their successors.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_column).alias("text")
    )
    path = work_root(spark, "blocks")
    rows.mapInPandas(
        _blocks, "block long, ids array<long>, training binary, lengths binary, words binary, word_order binary, tokens binary, number long"
    ).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    total = blocks.agg(F.sum("number")).first()[0] or 0
    parts = max(1, -(-total // TOKENS_IN_PART))
    frequent = _frequent_words(blocks, total)
    frequent_totals = _training_counts(blocks, frequent)
    answers = _ask(blocks, parts, frequent).groupBy("part").applyInPandas(
        lambda asked: _answer(asked, frequent, frequent_totals), f"block long, part int, {ANSWERED}"
    )
    gathered = answers.groupBy("block").agg(
        F.collect_list(F.struct("part", *(c.split()[0] for c in ANSWERED.split(", ")))).alias("answers")
    )

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                yield _scores(block, list(block["answers"]), parts)

    return blocks.drop("words").join(gathered, "block").mapInPandas(
        of_batches, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def _frequent_words(blocks: DataFrame, total: int) -> np.ndarray:
    """Hashes of words that make up more than one in ``FREQUENT`` tokens; so there are fewer than that."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                tokens = _tokens(block)
                counts = np.bincount(tokens)
                often = np.flatnonzero(counts * 2 * FREQUENT > len(tokens))
                yield pd.DataFrame({"word": _hashes(block).view(np.int64)[often], "number": counts[often]})

    counted = blocks.select("words", "word_order", "tokens").mapInPandas(of_batches, "word long, number long").groupBy("word")
    found = counted.agg(F.sum("number").alias("number")).where(F.col("number") * FREQUENT > total).collect()
    return np.unique(np.array([START, *(r["word"] for r in found)], np.int64).view(np.uint64))


def _training_counts(blocks: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each of the frequent words occurs in training texts; a text starts as often as one ends."""
    wanted = np.where(frequent == START, np.uint64(END), frequent)

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                words = _hashes(block)
                training = np.repeat(np.frombuffer(block["training"], np.uint8), unpacked(block["lengths"], np.int32))
                counts = np.bincount(_tokens(block), training, len(words)).astype(np.int64)
                often = np.isin(words, wanted)
                yield pd.DataFrame({"word": words[often].view(np.int64), "number": counts[often]})

    counted = blocks.select("words", "word_order", "training", "lengths", "tokens").mapInPandas(of_batches, "word long, number long")
    found = {r["word"]: r["number"] for r in counted.groupBy("word").agg(F.sum("number").alias("number")).collect()}
    return np.array([found.get(int(w), 0) for w in wanted.view(np.int64)], np.int64)

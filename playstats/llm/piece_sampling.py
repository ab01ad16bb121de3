"""Sampled SentencePiece segmentations and their lossless decoding.

A text can be cut into the pieces of a vocabulary in many ways, which form a
lattice over its bytes. Forward filtering sums the weights of all ways to reach
each place; backward sampling then walks from the end and draws each piece in
proportion to the ways that lead through it. The draws depend only on the
row's key, the seed and the place in the text, so the same row is always cut
the same way, wherever and however often it is processed.

Pieces never cross a blank, so the lattice falls apart into words, and each
distinct word of a block of texts is filtered once. Where no piece at all
crosses a place, as between most characters of scripts without blanks, the
lattice falls apart further without any effect on the draws.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import byte_text
from playstats.session import table_path

MODEL_FILE = "piece_bpe_32k.model"
_BYTE_WEIGHT = -12.0
_BLOCK = 3 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLANK = 0x20


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _extend(code, byte):
    return (code + byte + np.uint64(1)) * _FACTOR


class Vocabulary:
    """Pieces of a SentencePiece model with byte fallback, as arrays.

    The weight of a piece is its log probability times ``sharpness``. BPE
    models store merge ranks instead; these are read as frequency ranks, with
    a probability in inverse proportion.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        scores = {i: model.get_score(i) for i in ids}
        ranked = all(score == int(score) for score in scores.values())
        self.bytes_of = [b""] * len(ids)
        self.byte_ids = np.zeros(256, np.int32)
        prefixes: dict[int, tuple[int, float]] = {}
        with np.errstate(over="ignore"):
            for i in ids:
                piece = model.id_to_piece(i)
                if model.is_byte(i):
                    self.bytes_of[i] = bytes([int(piece[3:5], 16)])
                    self.byte_ids[self.bytes_of[i][0]] = i
                    continue
                if model.is_control(i) or model.is_unknown(i) or "▁" in piece[1:]:
                    continue
                self.bytes_of[i] = piece.replace("▁", " ").encode()
                code = np.uint64(0)
                for byte in self.bytes_of[i]:
                    code = _extend(code, np.uint64(byte))
                    prefixes.setdefault(int(code), (-1, 0.0))
                weight = -np.log(2 - scores[i]) if ranked else scores[i]
                prefixes[int(code)] = (i, max(sharpness * weight, _BYTE_WEIGHT))
        self.codes = np.array(sorted(prefixes), np.uint64)
        self.ids = np.array([prefixes[int(c)][0] for c in self.codes], np.int32)
        self.weights = np.array([prefixes[int(c)][1] for c in self.codes])
        self.longest = max(map(len, self.bytes_of))
        self.marks = np.zeros(1 << 22, bool)
        self.marks[self.codes >> np.uint64(42)] = True
        self.lengths = np.array([len(b) for b in self.bytes_of], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a sequence of piece ids."""
        lengths = self.lengths[ids]
        shift = self.offsets[ids] - (np.cumsum(lengths) - lengths)
        return self.flat[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()[1:]


@lru_cache(maxsize=2)
def vocabulary(model_file: str, sharpness: float = 1.0) -> Vocabulary:
    return Vocabulary(model_file, sharpness)


class _Lattice:
    """Forward-filtered lattices of distinct words, laid end to end in ``data``.

    ``cuts`` are the places that no piece crosses; the stretches between them
    are independent. Edges are sorted by the place they end at. ``first``
    gives the first edge into each place and ``cdf`` the running probability
    of taking an edge among those into the same place.
    """

    def __init__(self, vocab: Vocabulary, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray):
        n = len(data)
        left = np.repeat(begins + lengths, lengths)
        starts, ends, ids, weights = self._edges(vocab, data, left)
        crossed = np.cumsum(np.bincount(starts + 1, minlength=n + 2) - np.bincount(ends + 1, minlength=n + 2))
        self.cuts = np.flatnonzero(crossed[:n] == 0)
        self.begin = np.repeat(self.cuts, np.diff(self.cuts, append=n))
        depth = ends - self.begin[ends]
        deepest = int(depth.max(initial=0))
        depth = depth.astype(np.min_scalar_type(deepest))
        order = np.argsort(ends, kind="stable")
        order = order[np.argsort(depth[order], kind="stable")]
        self.starts, ends, self.ids, weights = starts[order], ends[order], ids[order], weights[order]
        new = np.ones(len(ends), bool)
        new[1:] = ends[1:] != ends[:-1]
        self.first = np.zeros(n, np.int64)
        self.first[ends[new]] = np.flatnonzero(new)
        # Logarithms, since the sums of a long stretch leave a double's range. The last entry stands for a beginning.
        total, self.cdf = np.zeros(n + 1), np.zeros(len(ends))
        before = np.where(self.starts == self.begin[self.starts], n, self.starts - 1)
        bounds = np.searchsorted(depth[order], np.arange(deepest + 2))
        for low, high in zip(bounds, bounds[1:]):
            flow = total[before[low:high]] + weights[low:high]
            heads = np.flatnonzero(new[low:high])
            sizes = np.diff(heads, append=high - low)
            most = np.maximum.reduceat(flow, heads)
            flow = np.exp(flow - np.repeat(most, sizes))
            sums = np.add.reduceat(flow, heads)
            total[ends[low:high][heads]] = most + np.log(sums)
            share = np.cumsum(flow / np.repeat(sums, sizes))
            self.cdf[low:high] = share - np.repeat(share[heads] - flow[heads] / sums, sizes)
        self.cdf[np.flatnonzero(new)[1:] - 1] = 2.0
        self.cdf[-1:] = 2.0

    @staticmethod
    def _edges(vocab: Vocabulary, data: np.ndarray, left: np.ndarray):
        """Start, last byte, id and weight of every piece that fits somewhere."""
        lead = (data & 0xC0) != 0x80
        width = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
        known = np.zeros(len(data), bool)
        place, code, found = np.arange(len(data)), np.zeros(len(data), np.uint64), []
        for length in range(1, vocab.longest + 1):
            inside = place + length <= left[place]
            place, code = place[inside], code[inside]
            code = _extend(code, data[place + length - 1].astype(np.uint64))
            likely = vocab.marks[code >> np.uint64(42)]
            place, code = place[likely], code[likely]
            entry = np.minimum(np.searchsorted(vocab.codes, code), len(vocab.codes) - 1)
            real = vocab.codes[entry] == code
            place, code, entry = place[real], code[real], entry[real]
            piece = vocab.ids[entry] >= 0
            at, entry = place[piece], entry[piece]
            found.append((at, at + length - 1, vocab.ids[entry], vocab.weights[entry]))
            known[at[width[at] == length]] = True
            if not len(place):
                break
        # A character without a piece of its own is spelled out in bytes.
        spelled = np.flatnonzero(~known[np.maximum.accumulate(np.where(lead, np.arange(len(data)), 0))])
        found.append((spelled, spelled, vocab.byte_ids[data[spelled]], np.full(len(spelled), _BYTE_WEIGHT)))
        return tuple(np.concatenate(parts) for parts in zip(*found))


def _sample_block(vocab: Vocabulary, texts: list[np.ndarray], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of some texts, none of them empty, and the number of pieces of each."""
    blank = np.full(1, _BLANK, np.uint8)
    flat = np.concatenate([part for text in texts for part in (blank, text)])
    bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
    starts = np.flatnonzero(flat == _BLANK)
    lengths = np.diff(starts, append=len(flat))
    hashes = byte_text.span_hashes(byte_text.prefix_sums(flat), starts, starts + lengths)
    _, example, word = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = lengths[example]
    begins = np.cumsum(sizes) - sizes
    data = flat[np.repeat(starts[example] - begins, sizes) + np.arange(sizes.sum())]
    lattice = _Lattice(vocab, data, begins, sizes)

    # The last byte of every stretch between cuts, in each occurrence of its word.
    stretch = np.searchsorted(lattice.cuts, np.append(begins, len(data)))
    count = np.diff(stretch)[word]
    entry = np.arange(count.sum()) + np.repeat(stretch[word] - np.cumsum(count) + count, count)
    place = np.append(lattice.cuts[1:], len(data))[entry] - 1
    at = place + np.repeat(starts - begins[word], count)
    doc = np.repeat(np.searchsorted(bounds, starts, "right") - 1, count)
    salt = seeds[doc] - bounds[doc].astype(np.uint64) * _FACTOR
    chosen = np.full(len(flat), -1, np.int32)
    while len(place):
        draw = (byte_text.mix(salt + at.astype(np.uint64) * _FACTOR) >> np.uint64(11)) * 2.0 ** -53
        edge = lattice.first[place]
        further = np.flatnonzero(draw > lattice.cdf[edge])
        while len(further):
            edge[further] += 1
            further = further[draw[further] > lattice.cdf[edge[further]]]
        begin = lattice.starts[edge]
        at = at - (place - begin)
        chosen[at] = lattice.ids[edge]
        more = begin != lattice.begin[begin]
        place, at, salt = begin[more] - 1, at[more] - 1, salt[more]
    used = np.flatnonzero(chosen >= 0)
    return chosen[used], np.diff(np.searchsorted(used, bounds))


def sample_pieces(vocab: Vocabulary, texts: pa.Array, keys: pa.Array) -> pa.Array:
    """A sampled segmentation of each text as piece ids, drawn by its 64-bit key."""
    seeds = byte_text.mix(keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
    counts, parts, block, rows, held = np.zeros(len(texts), np.int64), [], [], [], 0

    def finish():
        if block:
            ids, counts[rows] = _sample_block(vocab, block, seeds[rows])
            parts.append(ids)

    for row, data in enumerate(byte_text.byte_arrays(texts)):
        if held + len(data) > _BLOCK:
            finish()
            block, rows, held = [], [], 0
        if len(data):
            block.append(data)
            rows.append(row)
            held += len(data)
    finish()
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.int32), *parts])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=texts.is_null())


def encode(text: Column, key: Column, model_file: str, seed: int = 0, sharpness: float = 1.0) -> Column:
    """Piece ids of a text, sampled by the row's key. Null stays null and an empty text has no pieces.

    ``model_file`` is read once, here; its vocabulary travels with the tasks.
    """
    vocab = vocabulary(model_file, sharpness)

    def sample(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return sample_pieces(vocab, texts, keys)

    # Called nondeterministic so that the plan never samples a text twice.
    return F.arrow_udf(sample, "array<int>").asNondeterministic()(text, F.xxhash64(F.lit(seed), key))


def decode(ids: Column, model_file: str) -> Column:
    """The text that a sequence of piece ids stands for, byte for byte."""
    vocab = vocabulary(model_file)

    def join(lists: pa.Array) -> pa.Array:
        values = lists.values.to_numpy(zero_copy_only=False)
        bounds, missing = lists.offsets.to_numpy(), lists.is_null().to_pylist()
        return pa.array([None if gone else vocab.decode(values[a:b]).decode()
                         for gone, a, b in zip(missing, bounds, bounds[1:])], pa.string())

    return F.arrow_udf(join, "string")(ids)


def encode_documents(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of ``text`` by ``doc_id``. It replaces a column of that name."""
    return docs.withColumn("piece_ids", encode(F.col("text"), F.col("doc_id"), model_file, seed))


def encode_checked(text: Column, key: Column, model_file: str, seed: int = 0) -> Column:
    """The pieces that ``encode`` draws (``piece_ids``), and whether they decode to exactly the text (``lossless``).

    Both happen in one call, so the pieces need not be sent to a second one.
    """
    vocab = vocabulary(model_file)

    def sample(texts: pa.Array, keys: pa.Array) -> pa.Array:
        pieces = sample_pieces(vocab, texts, keys)
        values, bounds = pieces.values.to_numpy(), pieces.offsets.to_numpy()
        lossless = [vocab.decode(values[a:b]) == data.tobytes()
                    for data, a, b in zip(byte_text.byte_arrays(texts), bounds, bounds[1:])]
        return pa.StructArray.from_arrays([pieces, pa.array(lossless, pa.bool_())], ["piece_ids", "lossless"])

    kind = "struct<piece_ids:array<int>,lossless:boolean>"
    return F.arrow_udf(sample, kind).asNondeterministic()(text, F.xxhash64(F.lit(seed), key))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document, and whether they decode to exactly its text."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    coded = docs.select("doc_id", encode_checked(F.col("text"), F.col("doc_id"), default_model()).alias("coded"))
    return coded.select("doc_id", F.size("coded.piece_ids").alias("n_pieces"), "coded.lossless", "coded.piece_ids")

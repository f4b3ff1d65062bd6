"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

A model is compiled once per process into

* the normaliser: white space is written as the marker ``▁`` and one marker is put first, as
  the model's normaliser settings ask;
* the pieces: a character trie whose final states emit a piece;
* byte fallback: a character that no piece holds emits one piece per UTF-8 byte.

Composed with an input, these give a lattice of pieces over its characters. The encoding is the
lattice's shortest path in the tropical semiring (weights add along a path, the least wins).
In a unigram model a piece weighs its negated score. In a merge (BPE) model the weights stand on
pairs of neighbours: a boundary between two pieces weighs nothing if merging would leave it
standing, and is infinitely heavy if some merge would cross it. Exactly one path is finite, and
it is the merged sequence.

No piece holds a marker behind another character, so a text is cut before each run of markers
and the parts, mostly words, are solved once and remembered.

Null texts encode as null, empty texts as no pieces. Decoding gives the text back exactly, but
for models that do not know bytes (unknown characters decode as the model's unknown sign).
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from temblor.llm.remembered import Remembered

MARK = "▁"

UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
INFINITE = float("inf")
REMEMBERED = 300_000
"""Words, and pairs of pieces, whose solution a process keeps in mind."""
_compiled: dict[tuple[bytes, int], Transducer] = {}


class Transducer:
    """A compiled model: ``encode`` and ``decode`` for single texts."""

    def __init__(self, model: bytes, remember: int = REMEMBERED):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("models that map characters or drop white space are not supported")
        self.merging = proto.trainer_spec.model_type == BPE
        if not self.merging and proto.trainer_spec.model_type != UNIGRAM:
            raise ValueError("only unigram and BPE models have pieces to weigh")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        kinds = [p.type for p in proto.pieces]
        if USER_DEFINED in kinds:
            raise ValueError("models with user-defined symbols are not supported")
        self.pieces = [p.piece for p in proto.pieces]
        self.scores = [p.score for p in proto.pieces]
        self.unknown = kinds.index(UNKNOWN)
        self.ids = {p: i for i, p in enumerate(self.pieces) if kinds[i] == NORMAL}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if kinds[i] == BYTE}
        self.surfaces = [p.encode() for p in self.pieces]
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        for i, kind in enumerate(kinds):
            if kind == CONTROL:
                self.surfaces[i] = b""
        self.surfaces[self.unknown] = (proto.trainer_spec.unk_surface or " ⁇ ").encode()
        self.cuts_at_marks = not any(MARK in p.lstrip(MARK) for p in self.ids)
        self.parts = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
        self.unknown_weight = 10.0 - min((self.scores[i] for i in self.ids.values()), default=0)
        self.trie: dict = {}
        for piece, i in self.ids.items():
            node = self.trie
            for c in piece:
                node = node.setdefault(c, {})
            node[""] = i
        self.right: dict[int, list] = {}
        self.left: dict[int, list] = {}
        self.stands = Remembered(lambda pair: self.boundary_stands(*pair), remember)
        self.known = Remembered(lambda part: array("i", self.shortest_path(part)).tobytes(),
                                remember)

    def merged(self, text: str) -> tuple[str, list[tuple[str, str]]]:
        """The merge steps that build a piece from its characters: its final form and steps."""
        symbols, steps = list(text), []
        while len(symbols) > 1:
            best = max(((self.scores[self.ids[a + b]], -k) for k, (a, b) in
                        enumerate(zip(symbols, symbols[1:])) if a + b in self.ids), default=None)
            if best is None:
                break
            k = -best[1]
            steps.append((symbols[k], symbols[k + 1]))
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
        return symbols[0], steps

    def edge(self, piece: int, rightmost: bool) -> list[tuple[str, float]]:
        """The symbols that stand at one end of a piece while it is built, each with the score
        of the merge that ends it (minus infinity for the finished piece)."""
        known = self.right if rightmost else self.left
        if piece not in known:
            text = self.pieces[piece]
            parts = dict((a + b, (a, b)) for a, b in self.merged(text)[1])
            chain, above = [], -INFINITE
            while True:
                chain.append((text, above))
                if text not in parts:
                    break
                above = self.scores[self.ids[text]]
                text = parts[text][rightmost]
            known[piece] = chain[::-1]
        return known[piece]

    def boundary_stands(self, a: int, b: int) -> bool:
        """Whether merging the text of two finished pieces leaves both as they are.

        Merges run from the highest score down and from left to right among equals. The symbols
        beside the boundary change as each piece grows. A merge across the boundary happens if
        it scores above the next merge within the left piece and not below that in the right.
        """
        left, right = self.edge(a, True), self.edge(b, False)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            across = self.ids.get(x + y)
            if across is not None and self.scores[across] > x_ends \
                    and self.scores[across] >= y_ends:
                return False
            if x_ends == y_ends == -INFINITE:
                return True
            if x_ends >= y_ends:
                i += 1
            else:
                j += 1

    def arcs(self, part: str, i: int) -> list[tuple[int, int]]:
        """The lattice's arcs from position ``i``, shortest first: end position and piece, -1 for
        a character that only byte fallback covers."""
        node = self.trie.get(part[i])
        found = [] if node is not None and "" in node else [(i + 1, -1)]
        j, size = i + 1, len(part)
        while node is not None:
            if "" in node:
                found.append((j, node[""]))
            if j == size:
                break
            node = node.get(part[j])
            j += 1
        return found

    def finite_path(self, part: str) -> list[tuple[int, int]]:
        """The only path without an infinite boundary, as (end, piece).

        All finite paths of a merge model weigh nothing, so the search goes depth first, longest
        arcs first, and turns back from positions that lead nowhere.
        """
        path: list[tuple[int, int]] = []
        open_arcs, stuck, before = [self.arcs(part, 0)], set(), -1
        stands, size = self.stands, len(part)
        while True:
            while not open_arcs[-1]:
                open_arcs.pop()
                stuck.add(path.pop()[0])
                before = path[-1][1] if path else -1
            arc = open_arcs[-1].pop()
            end, piece = arc
            if end in stuck:
                continue
            if before >= 0 <= piece and not stands[before, piece]:
                continue
            path.append(arc)
            if end == size:
                return path
            before = piece
            open_arcs.append(self.arcs(part, end))

    def lightest_path(self, part: str) -> list[tuple[int, int]]:
        """The path of least total weight in a unigram model, as (end, piece)."""
        size = len(part)
        weight, last = [0.0] + [INFINITE] * size, [(0, -1)] * (size + 1)
        for i in range(size):
            for end, piece in self.arcs(part, i):
                total = weight[i] + (self.unknown_weight if piece < 0 else -self.scores[piece])
                if total < weight[end]:
                    weight[end], last[end] = total, (i, piece)
        path, j = [], size
        while j:
            i, piece = last[j]
            path.append((j, piece))
            j = i
        return path[::-1]

    def shortest_path(self, part: str) -> list[int]:
        """Compose one part with the transducer and read the pieces of the shortest path."""
        ids: list[int] = []
        start = 0
        for end, piece in self.finite_path(part) if self.merging else self.lightest_path(part):
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids.extend(self.bytes[b] for b in part[start:end].encode())
            elif not (ids and ids[-1] == self.unknown):
                ids.append(self.unknown)
            start = end
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of one text."""
        if not text:
            return np.zeros(0, np.int32)
        text = self.prefix + text.replace(" ", MARK)
        parts = self.parts.findall(text) if self.cuts_at_marks else [text]
        return np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32)

    def decode(self, ids) -> str:
        """The text that piece ids stand for."""
        surfaces = self.surfaces
        text = b"".join([surfaces[i] for i in ids]).decode("utf-8", "replace")
        return text.replace(MARK, " ")[len(self.prefix):]


def compiled(model: bytes, remember: int = REMEMBERED) -> Transducer:
    """The transducer of a model, compiled once per process."""
    if (model, remember) not in _compiled:
        _compiled.clear()
        _compiled[model, remember] = Transducer(model, remember)
    return _compiled[model, remember]


def read_model(path: str) -> bytes:
    """A model file's content, read where the job is planned; about 0.5 MB goes to each task."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids",
                 decoded_col: str | None = None, remember: int = REMEMBERED) -> DataFrame:
    """Add the piece ids of a text column as ``array<int>``; other columns pass unchanged.

    With ``decoded_col``, the text that the ids stand for is added too, in the same process. Columns
    that already have these names are replaced. A smaller ``remember`` takes less memory and more
    time, which suits a job whose other steps run in the same processes.
    """
    added = [T.StructField(ids_col, T.ArrayType(T.IntegerType()))]
    if decoded_col:
        added.append(T.StructField(decoded_col, T.StringType()))
    df = df.drop(*[field.name for field in added])
    schema = T.StructType([*df.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = compiled(model, remember)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                texts = rows.column(text_col).to_pylist()
                ids = [np.zeros(0, np.int32) if t is None else fst.encode(t) for t in texts]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                new = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)),
                                                mask=pa.array([t is None for t in texts]))]
                if decoded_col:
                    new.append(pa.array([None if t is None else fst.decode(x.tolist())
                                         for t, x in zip(texts, ids)], pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], schema.names)

    return df.mapInArrow(run, schema)


def decode_pieces(df: DataFrame, model: bytes, ids_col: str = "piece_ids",
                  text_col: str = "decoded") -> DataFrame:
    """Add the text that a column of piece ids stands for; null ids give null."""
    df = df.drop(text_col)
    schema = T.StructType([*df.schema.fields, T.StructField(text_col, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = compiled(model)
        for batch in batches:
            texts = []
            for ids in batch.column(ids_col):
                values = ids.values if ids.is_valid else None
                texts.append(None if values is None
                             else fst.decode(values.to_numpy(zero_copy_only=False).tolist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, text_col])

    return df.mapInArrow(run, schema)

"""SentencePiece encoding with the original byte span of every piece, and decoding."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tabsmith.llm.char_map import SPACE, CharMap
from tabsmith.llm.texts import id_and_text, id_type, slices

#: Most words that a process keeps the ids of.
CACHED_WORDS = 200_000
RUNS = re.compile(f"{SPACE}+[^{SPACE}]*")


class Pieces:
    """One model: the library segments text that this class has normalised.

    If no piece of the model has a space mark after another character, no merge crosses the
    start of a word, so words are encoded once and looked up from then on.
    """

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        model = ModelProto.FromString(self.processor.serialized_model_proto())
        self.map = CharMap(model.normalizer_spec)
        plain = ModelProto.FromString(self.processor.serialized_model_proto())
        spec = plain.normalizer_spec
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = b"", False, False, False
        self.raw = SentencePieceProcessor(model_proto=plain.SerializeToString())
        names = [p.piece for p in model.pieces]
        self.one_byte = np.array([p.type == ModelProto.SentencePiece.BYTE for p in model.pieces])
        self.bytes_of = np.where(self.one_byte, 1, [len(n.replace(SPACE, " ").encode()) for n in names])
        whole_words = not any(SPACE in n.lstrip(SPACE) for n in names)
        s = model.normalizer_spec
        self.by_word = whole_words and not s.precompiled_charsmap and s.add_dummy_prefix and s.escape_whitespaces and not s.remove_extra_whitespaces
        self.unknown = self.processor.unk_id()
        self.known: dict[str, bytes] = {}

    def _by_word(self, text: str) -> np.ndarray:
        words = text.split(" ")
        if "" in words:
            words = [w[1:] for w in RUNS.findall(SPACE + text.replace(" ", SPACE))]
        ids = [*map(self.known.get, words)]
        missing = [i for i, x in enumerate(ids) if x is None]
        if missing:
            for i, got in zip(missing, self.raw.encode([SPACE + words[i] for i in missing], num_threads=1), strict=True):
                ids[i] = np.array(got, dtype=np.int32).tobytes()
                if len(self.known) < CACHED_WORDS:
                    self.known[words[i]] = ids[i]
        return np.frombuffer(b"".join(ids), np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the start and end byte of each piece in the UTF-8 of ``text``."""
        if not text:
            return (np.empty(0, np.int32),) * 3
        if self.by_word and SPACE not in text:
            ids = self._by_word(text)
            if not (ids == self.unknown).any():
                ends = np.cumsum(self.bytes_of[ids]) - 1
                return ids, np.concatenate([[0], ends[:-1]]), ends
        normal, origin = self.map.normalise(text)
        ids = np.array(self.raw.encode(normal), dtype=np.int32)
        sizes = [1 if self.one_byte[i] else len(p.encode()) for i, p in zip(ids, self.raw.encode(normal, out_type=str), strict=True)]
        edges = np.cumsum([0, *sizes])
        return ids, origin[edges[:-1]], origin[edges[1:]]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids, num_threads=1) if ids else []


_loaded: dict[str, Pieces] = {}


def pieces_of(path: str) -> Pieces:
    """The model of ``path``, loaded once per process."""
    if path not in _loaded:
        _loaded[path] = Pieces(path)
    return _loaded[path]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    edges = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(parts).astype(np.int32)))


def _encode(batches: Iterable[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    own = pieces_of(model)
    for part in slices(batches):
        ids, starts, ends = zip(*[own.encode(t) for t in part.column("text").to_pylist()], strict=True)
        decoded = pa.array(own.decode([i.tolist() for i in ids]), pa.string())
        yield pa.RecordBatch.from_arrays([part.column("id"), _lists(ids), _lists(starts), _lists(ends), decoded], names=["id", "pieces", "starts", "ends", "decoded"])


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``pieces``, ``starts``, ``ends`` and ``decoded``.

    ``pieces`` are the ids that the library gives for the whole text, without begin or end
    ids; ``starts`` and ``ends`` are byte offsets of each piece in the text's UTF-8; and
    ``decoded`` is the text that the ids decode to.  Null and empty texts have no pieces and
    decode to "".  Repeated rows each get a result row; other columns are left out.
    """
    schema = f"id {id_type(docs, id_col)}, pieces array<int>, starts array<int>, ends array<int>, decoded string"
    return id_and_text(docs, id_col, text_col).mapInArrow(partial(_encode, model=model), schema).withColumn(id_col, F.col("id")).select(id_col, "pieces", "starts", "ends", "decoded")

"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings by merge rank. Each byte is written as one
printable character, each token becomes a piece whose score is its negative
rank, and text is left unnormalised: sentencepiece then joins the pair of
lowest rank first, which is what byte-level BPE does. Texts are first split by
the vocabulary's split pattern and each part is encoded on its own.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_documents

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_RUNNING_BLANK = re.compile(r"\s (?:\s|\Z)")

# Parts of a text handled at once, and parts whose tokens a worker remembers.
# Neither changes a result.
BLOCK_PARTS = 50_000
REMEMBERED_PARTS = 200_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without a gap")
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> dict[int, str]:
    """One visible character for each byte value, none of them white space."""
    visible = {b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()}
    spare = iter(range(256, 512))
    return {b: chr(b) if b in visible else chr(next(spare)) for b in range(256)}


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    letters = byte_characters()
    model = pb.ModelProto()
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(letters[b] for b in token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to token ids and ids back to bytes."""

    def __init__(self, tokens: list[bytes], model: bytes | None = None, pattern: str = SPLIT_PATTERN):
        import sentencepiece

        self.tokens = tokens
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model or build_model(tokens))
        self.split = regex.compile(pattern)
        self.letters = str.maketrans({chr(b): c for b, c in byte_characters().items()})
        # A part that is itself a token keeps that token's id, whatever merges would give.
        self.whole = {}
        for rank, token in enumerate(tokens):
            try:
                self.whole[token.decode()] = (rank,)
            except UnicodeDecodeError:
                pass
        self.ids = list(range(len(tokens) + 1))  # remembered parts share these numbers
        self.known = dict(self.whole)
        self.words: dict[str, tuple[int, ...]] = {}

    def _learn(self, parts: list[str]) -> None:
        new = list(set(parts).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED_PARTS + len(self.whole):
                self.known = dict(self.whole)
                new = list(set(parts).difference(self.known))
            mapped = [p.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters) for p in new]
            same = self.ids.__getitem__
            self.known.update((part, tuple(map(same, ids))) for part, ids in zip(
                new, self.pieces.encode(mapped, num_threads=1), strict=True))

    def _encode_parts(self, parts: list[str]) -> list[int]:
        self._learn(parts)
        return list(chain.from_iterable(map(self.known.__getitem__, parts)))

    def _encode_words(self, words: list[str]) -> list[int]:
        """Token ids of words that each follow one blank."""
        new = list(set(words).difference(self.words))
        if new:
            if len(self.words) + len(new) > REMEMBERED_PARTS:
                self.words = {}
                new = list(set(words))
            split = [self.split.findall(" " + w) for w in new]
            self._learn(list(chain.from_iterable(split)))
            self.words.update((w, self.known[parts[0]] if len(parts) == 1 else
                               tuple(chain.from_iterable(map(self.known.__getitem__, parts))))
                              for w, parts in zip(new, split, strict=True))
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def encode_blocks(self, text: str) -> Iterator[list[int]]:
        """Token ids of ``text``, some thousand parts at a time.

        A part never reaches over a single blank, so a text can be cut there
        first and most words are known already. White space that runs on
        around a blank can form longer parts; such a text is split as a whole.
        """
        if _RUNNING_BLANK.search(text):
            found = (m.group() for m in self.split.finditer(text))
            yield from map(self._encode_parts, iter(lambda: list(islice(found, BLOCK_PARTS)), []))
            return
        first, *words = text.split(" ")
        yield self._encode_parts(self.split.findall(first))
        for start in range(0, len(words), BLOCK_PARTS):
            yield self._encode_words(words[start:start + BLOCK_PARTS])

    def encode(self, text: str | None) -> list[int]:
        return list(chain.from_iterable(self.encode_blocks(text or "")))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _rank_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(documents: DataFrame, rank_path: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens`` and ``token_ids`` of its whole text.

    A null or empty text has no tokens; ids are passed through, null or
    repeated, and other columns are left out. The vocabulary is read once by
    the caller (``rank_path``, by default in the folder TOKENIZER_DIR) and
    sent to the workers, about 2 MB.
    """
    tokens = read_ranks(_rank_path(rank_path))
    model = build_model(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokens, model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [pa.array(bpe.encode(t.as_py()), pa.int32()) for t in part.column(1)]
                ends = [0]
                for x in ids:
                    ends.append(ends[-1] + len(x))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) for x in ids], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(ids))],
                    names=["doc_id", "n_tokens", "token_ids"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>")


def round_trip_digests(documents: DataFrame, rank_path: str | None = None,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again; keep digests of both.

    ``ids_sha256`` is over the decimal ids joined by one space,
    ``decoded_sha256`` over the decoded bytes, which equal the text's UTF-8
    bytes. Null texts count as empty. Digests are fed block by block, so a
    very long text needs no more memory than its ids in one block.
    """
    tokens = read_ranks(_rank_path(rank_path))
    model = build_model(tokens)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokens, model)
        decimals = [str(i) for i in range(len(tokens))]
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column(1):
                n, by_ids, by_bytes = 0, hashlib.sha256(), hashlib.sha256()
                for ids in bpe.encode_blocks(text.as_py() or ""):
                    if ids:
                        by_ids.update(((" " if n else "") + " ".join(map(decimals.__getitem__, ids))).encode())
                        by_bytes.update(bpe.decode(ids))
                        n += len(ids)
                counts.append(n)
                encoded.append(by_ids.hexdigest())
                decoded.append(by_bytes.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    return round_trip_digests(read_documents(spark, folder))

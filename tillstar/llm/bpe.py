"""Encode texts as BPE token ids and decode them again, without a shuffle.

A batch of texts is reduced to its distinct words, `bpe_merges` merges all of these together, and
Arrow spreads their tokens back over the texts. The vocabulary is a byte-level BPE file in the JSON
format of the `tokenizers` package. That package only applies the file's normalisation and word
pattern, because these depend on its Unicode tables; it neither merges nor decodes.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.batches import (
    split_batches,
    list_sizes,
    to_list_array,
    sizes_to_offsets,
)
from tillstar.llm.bpe_merges import MergeTable
from tillstar.llm.text import text_or_empty

# More text at once means fewer distinct words per text. Results leave in smaller batches.
INPUT_BATCH_BYTES = 16 << 20
OUTPUT_BATCH_BYTES = 2 << 20
WORDS_PER_BATCH = 20_000

# Bytes that a byte-level vocabulary spells as themselves; the others take the letters from 256 on.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NON_PRINTABLE_BYTES = tuple(byte for byte in range(256) if byte not in PRINTABLE_BYTES)
CODEPOINT_TO_BYTE = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate(NON_PRINTABLE_BYTES, 256)
)

UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need of a tokenizer file.

    `letters` has the id of each byte's letter: in row 0 inside a word, in row 1 at its end.
    `text_rules` is the file without its model.
    """

    tokens: pa.Array
    letters: np.ndarray
    merges: MergeTable
    added: dict[str, int]
    text_rules: str
    decodes_bytes: bool

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a file where the job is submitted. One that would give other ids is refused."""
        file = json.loads(Path(path).read_text(encoding="utf-8"))
        model = file["model"]
        if unsupported := _find_unsupported_options(file):
            raise ValueError(
                f"{path} is not a plain byte-level BPE: {', '.join(unsupported)}"
            )
        ids = model["vocab"]
        added = {token["content"]: token["id"] for token in file["added_tokens"]}
        by_id = {number: token for token, number in (ids | added).items()}
        letters = np.zeros((2, max(CODEPOINT_TO_BYTE) + 1), np.int32)
        for row, suffix in enumerate(["", model.get("end_of_word_suffix") or ""]):
            letters[row, list(CODEPOINT_TO_BYTE)] = [
                ids[chr(c) + suffix] for c in CODEPOINT_TO_BYTE
            ]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        no_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return cls(
            tokens=pa.array([by_id.get(number) for number in range(max(by_id) + 1)]),
            letters=letters,
            merges=MergeTable.build(ids, merges),
            added=added,
            text_rules=json.dumps(file | no_model),
            decodes_bytes=file["decoder"] is not None,
        )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Per input row: `doc_id` and the `ids` of its whole text, and if asked for, these `decoded`.

    No special token is added, but one that is spelt out in a text gets its id. Nothing is
    truncated or padded. A null or empty text has no ids. Every row is encoded by itself, so null
    and repeated ids pass through. Other columns are ignored, and no rows give no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches(batches, INPUT_BATCH_BYTES):
            chunks, chunk_ids = encoder.distinct_chunks(batch["text"])
            chunked = pa.record_batch({"doc_id": batch["doc_id"], "chunks": chunks})
            for part in split_batches([chunked], OUTPUT_BATCH_BYTES // 4):
                columns = {
                    "doc_id": part["doc_id"],
                    "ids": _gather_ids(part["chunks"], chunk_ids),
                }
                if decoded:
                    columns["decoded"] = decode_ids(columns["ids"], vocabulary)
                yield pa.record_batch(columns)

    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return _map_in_arrow(
        texts, encode, "ids array<int>" + (", decoded string" if decoded else "")
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row of `doc_id` and `ids`: `doc_id` and `decoded`, as `decode_ids` gives it."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, OUTPUT_BATCH_BYTES):
            decoded = decode_ids(batch["ids"], vocabulary)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = encoded.select("doc_id", F.col("ids").cast("array<long>"))
    return _map_in_arrow(ids, decode, "decoded string")


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of ids, special tokens included; null and unknown ids give nothing.

    A file with a byte-level decoder gives back the bytes. One without gives the tokens as the
    vocabulary spells them, parted by spaces.
    """
    flat = ids.flatten()
    in_range = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(vocabulary.tokens)))
    tokens = vocabulary.tokens.take(pc.if_else(in_range, flat, None))
    sizes = list_sizes(ids)
    if tokens.null_count:
        sizes = _segment_sums(tokens.is_valid().to_numpy(zero_copy_only=False), sizes)
    spelt = to_list_array(tokens.drop_null(), sizes)
    if not vocabulary.decodes_bytes:
        return pc.binary_join(spelt, " ")
    texts = (
        text.translate(CODEPOINT_TO_BYTE)
        for text in pc.binary_join(spelt, "").to_pylist()
    )
    return pa.array(
        [text.encode("latin-1").decode(errors="replace") for text in texts], "string"
    )


class Encoder:
    """Turns texts into chunks, the distinct chunks into words, and the distinct words into ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        rules = Tokenizer.from_str(vocabulary.text_rules)
        self._vocabulary = vocabulary
        self._normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self._pre_tokenize = rules.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        blank_in_added = any(token.split() != [token] for token in vocabulary.added)
        self._drops_blanks = (
            self._words("a b\nc") == ["a", "b", "c"] and not blank_in_added
        )

    def distinct_chunks(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Each text as a list of chunk numbers, and the ids of each chunk.

        Where the tokenizer drops white space, chunks lie between blanks; else a text is one chunk.
        """
        if self._drops_blanks:
            chunks = pc.ascii_split_whitespace(texts)
        else:
            chunks = to_list_array(texts, np.ones(len(texts), np.int64))
        numbers, distinct = _dictionary_encode(chunks)
        parts = range(0, len(distinct), WORDS_PER_BATCH)
        ids = [
            self._chunk_ids(distinct.slice(start, WORDS_PER_BATCH)) for start in parts
        ]
        return numbers, pa.concat_arrays(ids)

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        words = pa.array(map(self._words, chunks.to_pylist()), pa.list_(pa.string()))
        numbers, distinct = _dictionary_encode(words)
        return _gather_ids(numbers, self._word_ids(distinct))

    def _words(self, chunk: str) -> list[str]:
        """Words in byte letters. An added token is a space, which is no such letter, and its id."""
        words = []
        for k, part in enumerate(self._added.split(chunk)):
            if k % 2:
                words.append(f" {self._vocabulary.added[part]}")
            else:
                words += [word for word, _ in self._pre_tokenize(self._normalize(part))]
        return words

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        is_added = pc.starts_with(words, " ")
        spelt = pc.if_else(is_added, " ", words)
        sizes = pc.utf8_length(spelt).to_numpy()
        letters = np.frombuffer(
            "".join(spelt.to_pylist()).encode("utf-32-le"), np.uint32
        )
        ends = sizes_to_offsets(sizes)[1:] - 1
        symbols = self._vocabulary.letters[0, letters]
        symbols[ends] = self._vocabulary.letters[1, letters[ends]]
        symbols[letters == ord(" ")] = [
            int(word) for word in words.filter(is_added).to_pylist()
        ]
        return to_list_array(*self._vocabulary.merges.apply(symbols, sizes))


def _find_unsupported_options(file: dict) -> list[str]:
    model, added = file["model"], file["added_tokens"]
    found = {
        "model": model["type"] != "BPE",
        "pre_tokenizer": '"ByteLevel"' not in json.dumps(file["pre_tokenizer"]),
        "decoder": file["decoder"] and file["decoder"]["type"] != "ByteLevel",
        "normalized": file["normalizer"]
        and any(token["normalized"] for token in added),
        **{name: model.get(name) for name in UNSUPPORTED_MODEL_OPTIONS},
        **{
            name: any(token[name] for token in added)
            for name in UNSUPPORTED_TOKEN_OPTIONS
        },
    }
    return [name for name, used in found.items() if used]


def _map_in_arrow(rows: DataFrame, function: Callable, columns: str) -> DataFrame:
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(function, f"doc_id {id_type}, {columns}")


def _dictionary_encode(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """Lists of strings as lists of numbers, and the distinct strings that these stand for."""
    encoded = lists.flatten().dictionary_encode()
    return to_list_array(encoded.indices, list_sizes(lists)), encoded.dictionary


def _gather_ids(numbers: pa.ListArray, ids: pa.ListArray) -> pa.ListArray:
    """For each list of numbers, the lists of `ids` at these positions, joined."""
    taken = ids.take(numbers.flatten())
    return to_list_array(
        taken.flatten(), _segment_sums(list_sizes(taken), list_sizes(numbers))
    )


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each segment of a flat array; segments may be empty."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])

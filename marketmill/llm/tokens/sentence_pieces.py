"""SentencePiece encoding and decoding. Encoding uses the tokenizers library and is verified against sentencepiece.

No shuffle is needed. Each task rebuilds the tokenizer from the broadcast model file.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from marketmill.llm.core import arrays
from marketmill.llm.core.blocks import BLOCK_BYTES, select_id_and_text, iter_blocks
from marketmill.llm.tokens import chunks
from marketmill.llm.tokens.piece_model import (
    SPACE_MARK,
    PieceModel,
    disable_normalisation,
)

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_IDS_PER_BATCH = BLOCK_BYTES // 4


class PieceEncoder:
    """Encodes batches of texts and optionally checks each for parity with the sentencepiece library.

    Both libraries normalise every text and tokenize every distinct chunk. Pieces never cross chunk boundaries,
    so a text's ids match if its normalised form and the ids of all its chunks match.
    """

    def __init__(self, model_file: bytes, verify: bool):
        self._model = PieceModel.parse(model_file)
        self._normalizer = self._model.normalizer()
        self._splits_at_spaces = self._model.splits_at_spaces()
        self._encode = chunks.ChunkEncoder(self._model.tokenizer())
        self._verify = verify
        if verify:
            self._original = SentencePieceProcessor(model_proto=model_file)
            self._original_for_chunks = SentencePieceProcessor(
                model_proto=disable_normalisation(model_file)
            )
        self._memo = chunks.ChunkCache(self._encode_chunks)

    def __call__(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray | None]:
        """Return the token ids and parity flag of each text. The flags are ``None`` if verification is disabled."""
        normalised = self._normalised(texts)
        if self._splits_at_spaces:
            text_chunks = chunks.split_before_spaces(normalised)
        else:
            text_chunks = arrays.to_list_array(
                normalised, np.ones(len(texts), np.int64)
            )
        encoded = self._memo(text_chunks)
        ids = chunks.concat_chunk_values(text_chunks, encoded.field("ids"))
        if not self._verify:
            return ids, None
        text_pairs = zip(texts.to_pylist(), normalised.to_pylist())
        parity = np.array(
            [
                self._original.normalize(raw) == norm.replace(" ", SPACE_MARK)
                for raw, norm in text_pairs
            ]
        )
        mismatch_mask = encoded.field("differs").to_numpy(zero_copy_only=False)
        parity[
            arrays.parent_indices(arrays.list_lengths(text_chunks))[mismatch_mask]
        ] = False
        return ids, parity

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            texts = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), pa.string()
            )
        if self._model.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def _encode_chunks(self, new_chunks: list[str]) -> pa.StructArray:
        ids = self._encode(new_chunks)
        mismatch_mask = np.zeros(len(new_chunks), bool)
        if self._verify and new_chunks:
            expected_ids = self._original_for_chunks.encode(new_chunks, num_threads=1)
            if not ids.equals(pa.array(expected_ids, ids.type)):
                mismatch_mask = np.array(
                    [
                        actual != expected
                        for actual, expected in zip(ids.to_pylist(), expected_ids)
                    ]
                )
        return pa.StructArray.from_arrays(
            [ids, pa.array(mismatch_mask)], ["ids", "differs"]
        )


class PieceDecoder:
    """Decodes batches of token id lists using a vectorized lookup of each piece's bytes."""

    def __init__(self, model_file: bytes):
        self._model = PieceModel.parse(model_file)
        self._surfaces = self._model.surfaces()
        self._table = pa.array(self._surfaces, pa.binary())

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list to text, or to null if the list is null or contains a null or out-of-vocabulary id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = arrays.list_lengths(id_lists)
        surfaces = self._table.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._table)))
        )
        joined = pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(arrays.to_list_array(surfaces, lengths), b""),
            None,
        )
        rows = zip(joined.to_pylist(), np.split(ids, np.cumsum(lengths)))
        return pa.array(
            [
                data and self._text(data[self._added_spaces(row_ids) :])
                for data, row_ids in rows
            ],
            pa.string(),
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading bytes that come from space marks rather than from spaces in the original text."""
        count = 0
        if self._model.adds_prefix or self._model.collapses_spaces:
            for text in (
                self._model.pieces[token_id].text
                for token_id in ids
                if self._surfaces[token_id]
            ):
                count += text.startswith(SPACE_MARK)
                if text != SPACE_MARK or not self._model.collapses_spaces:
                    break
        return count

    @staticmethod
    def _text(data: bytes) -> str:
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def encode_documents(
    documents: DataFrame, model_path: str, verify: bool = True, num_threads: int = 2
) -> DataFrame:
    """Encode each row to ``doc_id`` and ``ids``, without BOS or EOS tokens, using ``num_threads`` threads per task.

    ``verify`` adds two columns: ``parity``, whether the sentencepiece library produces the same ids, and
    ``round_trip``, whether the ids decode to the original text. The round trip fails if normalisation changes the
    text or if the text contains the space mark.

    A null or empty text produces no ids. Control piece names are treated as ordinary text. Rows are encoded
    independently, so duplicates and null ids are allowed.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    model_file = documents.sparkSession.sparkContext.broadcast(
        chunks.read_vocabulary_file(model_path)
    )
    PieceModel.parse(model_file.value)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks.configure_threads(num_threads)
        encoder = PieceEncoder(model_file.value, verify)
        decoder = PieceDecoder(model_file.value)
        for block in iter_blocks(batches):
            texts = block["text"].combine_chunks()
            ids, parity = encoder(texts)
            checks = (
                {"parity": parity, "round_trip": pc.equal(decoder(ids), texts)}
                if verify
                else {}
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"].combine_chunks(), "ids": ids, **checks}
            )

    schema = (
        "doc_id long, ids array<int>" + ", parity boolean, round_trip boolean" * verify
    )
    return select_id_and_text(documents).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Control pieces decode to an empty string, and each invalid UTF-8 byte decodes to U+FFFD. The text is null if
    ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    model_file = encoded_df.sparkSession.sparkContext.broadcast(
        chunks.read_vocabulary_file(model_path)
    )
    PieceModel.parse(model_file.value)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(model_file.value)
        for batch in batches:
            for row_slice in arrays.slice_by_weight(
                arrays.list_lengths(batch["ids"]), _IDS_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "text": decoder(batch["ids"][row_slice]),
                    }
                )

    ids_df = encoded_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("ids").cast("array<long>").alias("ids"),
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docgrid.llm import packing, tokens
from docgrid.llm.queries import default_tokenizer_file, packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same, read_rows


def expected_pieces(rows: list[tuple], window: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), window):
            piece = ids[start : start + window]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return pieces


def sequence_lengths(pieces: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 200_000)
    snippets = [
        *"  \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'sdAé1.-–<😀\0",
        "'re",
        "'ll",
        "the",
        " of",
        "<|endoftext|>",
    ]
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    rng = Random(1)
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    batches = [
        ["".join(rng.choices(snippets, k=rng.randrange(14))) for _ in range(3000)]
        for _ in range(3)
    ]
    for texts in [[""], EDGE_CASE_TEXTS[1:], *batches]:
        ids, counts = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("window", [1, 50, 64])
def test_packer_selects_best_fit_sequence(window):
    rng = Random(1)
    packer = packing.BestFitPacker(window)
    lengths = Counter()
    for length in (rng.randint(1, window) for _ in range(500)):
        expected_offset = max(
            (used for used in lengths.values() if used + length <= window), default=0
        )
        sequence_id, offset = packer.place(length)
        assert offset == lengths[sequence_id] == expected_offset
        lengths[sequence_id] += length


def test_packed_sequences_preserve_all_token_ids(spark):
    rng = Random(2)
    rows = [
        *((i, prose(rng, rng.randrange(60))) for i in range(100)),
        *make_edge_case_rows(),
        (-1, " a" * 47),
        (-2, " a" * 48),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    packed = packing.pack_documents(
        docs, default_tokenizer_file(), window=48, docs_per_shard=30
    ).cache()
    assert_same(packed.drop("sequence_id", "offset"), expected_pieces(rows, 48))
    assert max(sequence_lengths(packed.collect())) == 48
    concatenated = defaultdict(bytes)
    for piece in packed.orderBy("offset").collect():
        concatenated[piece.sequence_id] += piece.token_ids
    padded = {
        key: ids if len(ids).bit_count() == 1 else ids.ljust(4 * 48, b"\0")
        for key, ids in concatenated.items()
    }
    assert {
        row.sequence_id: row.token_ids
        for row in packing.build_padded_sequences(packed, 48).collect()
    } == padded


def test_packing_is_deterministic_and_spreads_duplicates_across_shards(spark):
    def pack(docs):
        return packing.pack_documents(
            docs, default_tokenizer_file(), window=32, docs_per_shard=50
        )

    docs = documents(spark, [(i, "tie " * (i % 9)) for i in range(200)])
    assert_same(pack(docs), pack(docs.repartition(3)))
    shard_sizes = Counter(
        piece.sequence_id % 4
        for piece in pack(documents(spark, [(1, "same")] * 200)).collect()
    )
    assert max(shard_sizes.values()) < 100
    null_id_rows = [(None, "tie " * (i % 9)) for i in range(200)]
    assert_same(
        *(
            pack(documents(spark, rows).coalesce(1))
            for rows in (null_id_rows, null_id_rows[::-1])
        )
    )


def test_packing_efficiency_exceeds_99_percent(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    pieces = packed_pieces(spark, medium_data).collect()
    expected = [
        (*span, zlib.crc32(ids), total)
        for *span, total, ids in expected_pieces(rows, 2048)
    ]
    assert_same([piece[:5] for piece in pieces], expected)
    assert np.mean(sequence_lengths(pieces)) > 0.99 * 2048

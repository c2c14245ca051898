import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabletwin.llm import jobs, packing, tokens
from tests.llm.support import make_documents_df, table
from tests.support import assert_same_rows, frame, read_pandas_table, tuples

FRAGMENTS = [
    *"the The don 's 'll ' é ß Ж 漢字 😀 42 ½ . !! < <|endoftext|> <|end".split(),
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x00",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u0301",
    ],
    "a" * 300,
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer_json())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_no_gaps(packed_pdf, max_length):
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        packed_pdf.offset == end_offsets - packed_pdf["length"]
    ).all() and end_offsets.max() <= max_length
    assert packed_pdf.sequence_id.unique().tolist() == list(
        range(packed_pdf.sequence_id.nunique())
    )


def test_wordwise_tokenization_matches_full_text_tokenization(ids_of):
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(4000)]
    texts += [
        f" a{chr(code)}b 1{chr(code)}2 .{chr(code)}'s {chr(code) * 2}"
        for code in range(0x900)
    ] + [None]
    tokenizer = tokens.WordwiseTokenizer(tokens.read_tokenizer_json())
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )
    assert [part.tolist() for part in tokenizer.encode(pa.array([None, ""]))] == [
        [],
        [0, 0, 0],
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer_json(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_patterns_assign_every_chunk_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern, num_sequences in packing.plan_patterns(histogram, 32):
        assert 0 < sum(length * num_chunks for length, num_chunks in pattern) <= 32
        assigned_counts.update(
            {length: num_chunks * num_sequences for length, num_chunks in pattern}
        )
    assert assigned_counts == histogram


def test_assigns_chunk_to_shortest_pack():
    assert set(packing.plan_patterns({7: 5, 6: 5, 2: 5}, 10)) == {
        (((6, 1), (2, 1)), 5),
        (((7, 1),), 5),
    }


def test_packing_matches_sequential_worst_fit_decreasing(spark):
    lengths = random.Random(9).choices(range(1, 65), k=1500)
    packs = []
    for length in sorted(lengths, reverse=True):
        shortest = min(
            packs,
            key=lambda pack: (sum(pack), tuple(Counter(pack).items())),
            default=[64],
        )
        if sum(shortest) + length <= 64:
            shortest.append(length)
        else:
            packs.append([length])
    packed_pdf = frame(
        packing.pack(table(spark, zip(lengths), "length int"), 64)
    ).sort_values("offset")
    assert sorted(packed_pdf.groupby("sequence_id")["length"].agg(list)) == sorted(
        packs
    )


def test_sequences_contain_every_token_exactly_once(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "twice é")] * 2,
        (4, " a" * 15),
        (5, "long 😀 " * 20_000),
    ]
    packed_df = packing.pack(
        packing.tokenize_into_pieces(make_documents_df(spark, rows), max_length=16), 16
    )
    sequences = tuples(packing.assemble_sequences(packed_df, 16, pad_id=9))
    sequences_by_id = {
        seq_id: (sizes, np.frombuffer(ids, "<u4")) for seq_id, sizes, ids in sequences
    }
    actual = [
        (
            doc_id,
            start,
            total,
            sequences_by_id[seq_id][1][offset : offset + size].tolist(),
        )
        for doc_id, start, size, total, _, seq_id, offset in tuples(packed_df)
    ]
    tokenized_docs = [(doc_id, [*ids_of(text), 0]) for doc_id, text in rows]
    assert_same_rows(
        actual,
        [
            (doc_id, start, len(ids), ids[start : start + 16])
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), 16)
        ],
    )
    for sizes, ids in sequences_by_id.values():
        assert (
            len(ids) == (sum(sizes) if sum(sizes).bit_count() == 1 else 16)
            and (ids[sum(sizes) :] == 9).all()
        )


def test_skewed_length_is_split_and_layout_is_deterministic(spark, configure):
    rng = random.Random(8)
    chunks_df = table(
        spark,
        [(n % 900, rng.choice([20, rng.randint(1, 64)])) for n in range(3000)],
        "n int, length int",
    )
    packed_df = packing.pack(chunks_df, 64, bucket_pieces=50)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    assert_same_rows(
        packed_df.select("n", "length"), tuples(chunks_df.select("n", "length"))
    )
    assert_no_gaps(frame(packed_df), 64)
    expected = tuples(packed_df)
    configure({"spark.sql.shuffle.partitions": "23"})
    assert_same_rows(
        packing.pack(packed_df.repartition(3), 64, bucket_pieces=50), expected
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        packing.pack(table(spark, [(length,)], "length int"), 64)


def test_empty_input_returns_no_rows(spark):
    assert jobs.packing_layout(make_documents_df(spark, [])).isEmpty()


def test_job_packs_corpus_with_high_utilization(spark, larger_data_dir, ids_of):
    docs_pdf = read_pandas_table(larger_data_dir, "documents")
    packed_pdf = frame(jobs.pack_documents(spark, larger_data_dir))
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text)
    }
    for chunk in packed_pdf.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
    assert packed_pdf.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert_no_gaps(packed_pdf, 1024)
    assert packed_pdf["length"].sum() > 0.99 * 1024 * packed_pdf.sequence_id.nunique()

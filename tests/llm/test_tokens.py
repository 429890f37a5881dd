"""Test encoding, sequence packing and the token store against the reference tokenizer."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc

from shopcensus.llm import packing, token_store, tokens
from tests.llm.corpus import (
    create_df,
    build_reference_tokenizer,
    prose,
    with_conflicting_columns,
)
from tests.plans import physical_plan, spark_settings

DOCS = [(doc_id, prose(doc_id, 3 * doc_id)) for doc_id in range(60, 3, -1)]
DOCS += [
    (100, None),
    (101, ""),
    (102, "a <|endoftext|> 🔥  b.\n\nC"),
    (103, prose("long", 40_000)),
]
DOCS += [
    (None, "no id"),
    (-7, "twice"),
    (-7, "twice"),
    (104, "one text"),
    (104, "another text"),
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = build_reference_tokenizer()
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r\x00\x1c\x7f.,.'sab1é\xa0\x85\u2003\u3000\u1680新²🔥-",
        "'ll",
        "The",
        ".\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6000)]
    texts += ["", " ", "x <|endoftext|> y"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    reference_tokenizer = build_reference_tokenizer(file)
    encoder = tokens.Encoder(tokens.read_vocabulary(path), end_id=9)
    for start in range(0, len(texts), 1000):
        batch = ["cut off", *texts[start : start + 1000]]
        ids, offsets = encoder.encode(pa.array(batch).cast(pa.binary()).slice(1))
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 9]
            for text in batch[1:]
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected
    for single_text in ("", "a"):
        assert encoder.encode(pa.array([single_text.encode()]))[0][-1] == 9


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    patterns = packing.plan_patterns(histogram, 32)
    packed_counts = Counter()
    for used_tokens, runs, num_sequences in patterns:
        assert (
            used_tokens == sum(length * num_pieces for length, num_pieces in runs) <= 32
        )
        packed_counts.update(
            {length: num_pieces * num_sequences for length, num_pieces in runs}
        )
    assert packed_counts == histogram
    assert len(patterns) <= 3 * len(histogram)

    bin_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        bin_loads.sort()
        bin_loads.append(
            length
            + (bin_loads.pop(0) if bin_loads and bin_loads[0] + length <= 32 else 0)
        )
    assert sorted(bin_loads) == sorted(
        used_tokens for used_tokens, _, count in patterns for _ in range(count)
    )


def test_packing_plan_stays_small_for_a_trillion_pieces():
    patterns = packing.plan_patterns(
        {length: 10**9 + length for length in range(1, 1025)}, 1024
    )
    assert len(patterns) <= 3 * 1024
    assert sum(p.used * p.sequences for p in patterns) > 0.99 * 1024 * sum(
        p.sequences for p in patterns
    )


def test_every_token_is_packed_exactly_once(spark, ids_of):
    docs_df = with_conflicting_columns(
        create_df(spark, DOCS), "length", "start", "ids", "running"
    )
    assigned_pieces = packing.assign_pieces_to_sequences(
        packing.tokenize_and_split(docs_df, 128), 128
    ).collect()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 128]),
            checksum(ids[start : start + 128]),
            len(ids),
        )
        for doc_id, ids in ((doc_id, ids_of(text, 0)) for doc_id, text in DOCS)
        for start in range(0, len(ids), 128)
    ]
    assert Counter(tuple(piece[:5]) for piece in assigned_pieces) == Counter(expected)

    lengths_by_sequence = defaultdict(list)
    for piece in sorted(assigned_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(lengths_by_sequence[piece.sequence_id])
        lengths_by_sequence[piece.sequence_id].append(piece.length)
    assert sorted(lengths_by_sequence) == list(range(len(lengths_by_sequence)))
    assert max(map(sum, lengths_by_sequence.values())) <= 128
    assert (
        len(lengths_by_sequence)
        <= sum(piece.length for piece in assigned_pieces) / 128 + 5
    )


def test_sequences_contain_pieces_followed_by_padding(spark, ids_of):
    docs = [*DOCS[:20], (100, None), (None, "no id"), (-7, "twice"), (-7, "twice")]
    sequences = packing.build_sequences(
        packing.tokenize_and_split(create_df(spark, docs), 64), 64, 5
    ).collect()
    expected = {doc_id: ids_of(text, 0) for doc_id, text in docs}
    for row in sequences:
        unpadded_ids = [
            i
            for p in row.pieces
            for i in expected[p.doc_id][p.start : p.start + p.length]
        ]
        assert np.frombuffer(row.ids, "<u4").tolist() == unpadded_ids + [5] * (
            64 - row.n_tokens
        )
    assert sum(row.n_tokens for row in sequences) == sum(
        len(expected[doc_id]) for doc_id, _ in docs
    )


def test_token_store_round_trips_in_doc_id_order(spark, tmp_path, ids_of, many_slices):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(
        with_conflicting_columns(create_df(spark, DOCS), "ids", "n_tokens"),
        path,
        end_id=2,
    )
    files = sorted(tmp_path.glob("tokens/*.orc"))
    stored_rows = [row for file in files for row in orc.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["doc_id"] for row in stored_rows] == [
        None,
        *sorted(n for n, _ in DOCS if n is not None),
    ]
    expected = Counter((doc_id, *ids_of(text, 2)) for doc_id, text in DOCS)
    assert Counter((row["doc_id"], *row["ids"]) for row in stored_rows) == expected

    offsets = accumulate((len(row["ids"]) for row in stored_rows), initial=0)
    expected_manifest = [
        (row["doc_id"], offset, len(row["ids"]), checksum(row["ids"]))
        for row, offset in zip(stored_rows, offsets)
    ]
    assert (
        sorted(
            token_store.token_manifest(spark, path).collect(), key=lambda row: row.start
        )
        == expected_manifest
    )


def test_orc_file_has_indexed_stripes_and_is_splittable(spark, tmp_path):
    path = str(tmp_path / "tokens")
    docs = [(2 * i, prose(i, 40)) for i in range(4000)]
    token_store.write_tokens(
        create_df(spark, docs), path, 2, stripe_bytes=2**16, index_stride=1000
    )
    (file,) = tmp_path.glob("tokens/*.orc")
    orc_file = orc.ORCFile(file)
    assert (orc_file.file_version, orc_file.row_index_stride) == ("0.12", 1000)
    assert orc_file.nstripes > 2

    hadoop_conf = spark._jsc.hadoopConfiguration()
    orc_file_class = spark._jvm.org.apache.orc.OrcFile
    reader = orc_file_class.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(file)),
        orc_file_class.readerOptions(hadoop_conf),
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert "kind: ROW_INDEX column: 1" in footer
    assert "kind: BLOOM_FILTER_UTF8 column: 1" in footer
    assert footer.count("kind: DIRECT_V2") == 4

    filtered_df = token_store.read_tokens(spark, path, [6, 7, 7000])
    assert "PushedFilters: [In(doc_id" in physical_plan(filtered_df)
    assert [row.doc_id for row in filtered_df.collect()] == [6, 7000]
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        partition_ids_df = token_store.read_tokens(spark, path).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids_df.distinct().count() > 2


def test_empty_input_produces_no_pieces_and_empty_store(spark, tmp_path):
    assert (
        packing.assign_pieces_to_sequences(
            packing.tokenize_and_split(create_df(spark, []))
        ).collect()
        == []
    )
    token_store.write_tokens(create_df(spark, []), f"{tmp_path}/tokens", end_id=2)
    assert token_store.token_manifest(spark, f"{tmp_path}/tokens").collect() == []

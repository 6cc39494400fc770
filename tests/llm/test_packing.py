import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricelens.llm import tokenizing
from pricelens.llm.packing import first_fit, pack_documents, build_padded_sequences
from pricelens.llm.queries import END_ID, TOKENIZER_FILE, packed_documents
from pricelens.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import generate_words, sort_rows

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x85\N{EM SPACE}\x1c,.!'saZà×1漢",
    "  ",
    "word",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map(
    "".join
)


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition)


def get_sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return list(sequence_lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXT_STRATEGY | st.none(), min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, n_ids = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, np.cumsum(n_ids)[:-1])] == list(
        map(ids_of, texts)
    )


def test_encoding_is_correct_after_cache_eviction(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_WORDS", 1)
    for text in ("one two three", "three two four"):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_normalizing_tokenizer_encodes_full_texts():
    definition = read_tokenizer("word_bpe_49k.json")
    text = "Some  MIXED\ntext"
    ids, _ = Encoder(definition).encode(pa.array([text, None]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )


def test_edge_case_rows_round_trip(table, definition, ids_of):
    rows = [(n, " ".join(generate_words(n, n))) for n in range(60)] + [
        (60, " ".join(generate_words(30_000, 1)))
    ]
    rows += [
        (61, None),
        (None, "no id"),
        (62, "twice"),
        (62, "twice"),
        (63, " a" * 63),
        (64, " a" * 64),
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in ((doc_id, [*ids_of(text), 7]) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    packed_df = pack_documents(table(rows), definition, 7, 64, group_text_bytes=50_000)
    chunks = packed_df.collect()
    sequences = dict(
        build_padded_sequences(packed_df, 9, 64).select("sequence_id", "ids").collect()
    )
    assert max(get_sequence_lengths(chunks)) == 64 and set(
        map(len, sequences.values())
    ) == {256}
    unpacked_ids = [
        np.frombuffer(sequences[c.sequence_id], "<u4", c.length, 4 * c.offset).tolist()
        for c in chunks
    ]
    actual = [
        (chunk.doc_id, chunk.start, chunk.doc_tokens, ids)
        for chunk, ids in zip(chunks, unpacked_ids)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    repacked_df = pack_documents(
        table(rows[::-1]).repartition(3), definition, 7, 64, group_text_bytes=50_000
    )
    assert sort_rows(repacked_df.collect()) == sort_rows(chunks)


def test_empty_table(table, definition):
    assert pack_documents(table([]), definition, END_ID).count() == 0


def test_corpus_is_packed_with_low_padding_overhead(
    spark, corpus_folder, corpus, ids_of
):
    chunks = packed_documents(spark, corpus_folder).collect()
    ids = {doc_id: np.array([*ids_of(text), END_ID], "<u4") for doc_id, text in corpus}
    for chunk in chunks:
        assert chunk.doc_tokens == len(ids[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    sequence_lengths = get_sequence_lengths(chunks)
    assert sum(sequence_lengths) == sum(map(len, ids.values()))
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )


def test_placement_per_group_matches_first_fit_decreasing(table, definition, ids_of):
    rows = [(n, " ".join(generate_words(n % 37, n))) for n in range(300)]
    n_bytes = sum(len(text) + 32 for _, text in rows)
    actual = pack_documents(
        table(rows), definition, END_ID, 64, group_text_bytes=n_bytes // 3 + 1
    ).collect()
    token_counts = {doc_id: len(ids_of(text)) + 1 for doc_id, text in rows}
    expected = [
        (doc_id, start, min(64, size - start))
        for doc_id, size in token_counts.items()
        for start in range(0, size, 64)
    ]
    assert sorted(chunk[:3] for chunk in actual) == expected
    bin_loads_by_group = {group: [0] * len(actual) for group in range(3)}
    for chunk in sorted(
        actual, key=lambda chunk: (-chunk.length, chunk.doc_id, chunk.start)
    ):
        bin_loads = bin_loads_by_group[chunk.sequence_id % 3]
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + chunk.length <= 64
        )
        assert (chunk.sequence_id // 3, chunk.offset) == (
            bin_index,
            bin_loads[bin_index],
        )
        bin_loads[bin_index] += chunk.length


def test_full_cache_retains_earliest_words(definition, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_WORDS", 100)
    encoder = Encoder(definition)
    cached_text = " the 12 words that always occur"
    for text in (
        cached_text,
        *(" ".join(f"w{n}x{batch}" for n in range(200)) for batch in range(3)),
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
    encoder._tokenizer = encoder._merger = None
    assert encoder.encode(pa.array([cached_text]))[0].tolist() == ids_of(cached_text)


@pytest.mark.parametrize(
    ("setting", "value"),
    [("_SLOT_BITS", 1), ("_SLOT_BITS", 22), ("_MAX_REMEMBERED_IDS", 9)],
)
def test_cache_distinguishes_similar_words(
    definition, ids_of, monkeypatch, setting, value
):
    monkeypatch.setattr(tokenizing, setting, value)
    encoder = Encoder(definition)
    words = [
        "q" * length + suffix
        for length in range(40)
        for suffix in ("a", "b", "a\0", "é")
    ]
    words += [f"a{chr(code_point)}n {chr(code_point)}" for code_point in range(0x500)]
    for text in (" ".join(words[::2]), " ".join(words), " ".join(words[::-1])):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm.arrays import mix64, iter_text_chunks, word_hashes
from pricelens.llm.hash_arrays import HashArrays, distribute_to_workers
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = [*" \t\n\x0b\x0c\r\x00\x1c\xa0aAÉé", "x" * 7, "y" * 30]
TEXT_BATCH_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=5,
)


@settings(deadline=None)
@given(TEXT_BATCH_STRATEGY)
def test_word_hashes_match_iff_words_match(texts):
    hashes, n_words = word_hashes(pa.array(["sliced off", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert n_words.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None)
@given(TEXT_BATCH_STRATEGY)
def test_chunking_keeps_texts_intact(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([batch, batch.slice(0, 0)], 10)
    ]
    assert all(chunks) and sum(chunks, []) == texts


@pytest.fixture
def stored(tmp_path):
    """Build a lookup table mapping hash(n) to (n + 1, 7) for n < 100,000, leaving one shard empty."""
    table = HashArrays(tmp_path.as_uri(), 3, 2)
    numbers = np.argsort(mix64(np.arange(100_000)))
    for shard in range(3):
        shard_numbers = numbers[(table.shard_of(mix64(numbers)) == shard) & (shard < 2)]
        table.write(
            shard,
            mix64(shard_numbers),
            np.stack([shard_numbers + 1, np.full(len(shard_numbers), 7)]),
        )
    return table


def assert_lookups(table):
    numbers = np.arange(200_000)
    is_present = (numbers < 100_000) & (table.shard_of(mix64(numbers)) < 2)
    assert np.array_equal(
        table.lookup(mix64(numbers)), [(numbers + 1) * is_present, 7 * is_present]
    )


def test_lookup_returns_stored_values_and_zero_for_missing_hashes(stored):
    assert_lookups(stored)


def test_remote_table_is_memory_mapped_from_local_copy(spark, stored, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.parent.as_uri()
    )
    remote_table = HashArrays(
        f"viewfs://models/all/{tmp_path.name}", stored.n_shards, stored.n_values
    )
    distribute_to_workers(spark, remote_table)
    assert_lookups(remote_table)


def test_lookup_raises_on_missing_shard(stored):
    with pytest.raises(FileNotFoundError, match="shard 3"):
        HashArrays(stored.uri, 4, 2).lookup(mix64(np.arange(100)))


def test_lookup_raises_when_worker_cannot_access_directory(tmp_path):
    with pytest.raises(FileNotFoundError):
        HashArrays((tmp_path / "elsewhere").as_uri(), 1, 1).lookup(mix64(np.arange(1)))

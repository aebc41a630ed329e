"""Tests for batching, shuffle messages, connected components and scratch storage."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm.arrays import hash_words
from lendmart.llm.components import connected_components, find_local_roots
from lendmart.llm.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRouter,
    serialise_columns,
    deserialise_columns,
)
from lendmart.llm.scratch import interim_tables, store
from lendmart.llm.tasks import rebatch_by_size
from lendmart.runtime import create_small_df
from tests.llm.samples import to_ragged_bytes, split_lowercase_words
from tests.support import rows_of


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_column_serialisation_round_trips(numbers):
    values = np.array(numbers, np.int64)
    columns = {
        "signed": values,
        "rising": np.sort(values),
        "unsigned": values.view(np.uint64),
        "narrow": values.astype(np.uint8)[::2],
        "flags": values > 0,
    }
    for name, restored in deserialise_columns(serialise_columns(columns)).items():
        assert (
            restored.dtype == columns[name].dtype
            and restored.tolist() == columns[name].tolist()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÄä\x00 \n\x0e", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(to_ragged_bytes(texts))
    words = [split_lowercase_words(text) for text in texts]
    assert hashes.lengths.tolist() == [len(row) for row in words]
    pairs = set(zip(hashes.values.tolist(), sum(words, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_rebatching_limits_bytes_without_splitting_rows():
    texts = ["x" * size for size in (10, 5000, 0, 300, 300, 300, 300, 0)] * 3
    tables = list(
        rebatch_by_size(pa.table({"text": texts}).to_batches(5), "text", limit=600)
    )
    assert [text for table in tables for text in table["text"].to_pylist()] == texts
    assert all(sum(map(len, table["text"].to_pylist()[:-1])) < 600 for table in tables)


def test_router_delivers_items_over_multiple_hops(spark):
    router = ShuffleRouter(receivers=50, fan_out=4)
    messages = []
    for sender in range(9):
        sent = router.send(sender, np.arange(200) % 50, {"value": np.arange(200)})
        assert len(sent["parcel"]) <= 4
        messages += zip(sent["address"].tolist(), sent["parcel"])

    def emit_received_items(receiver, items):
        yield {
            "receiver": [receiver] * len(items["value"]),
            "sender": items["sender"],
            "value": items["value"],
        }

    received_df = router.receive(
        create_small_df(spark, messages, MESSAGE_SCHEMA),
        emit_received_items,
        "receiver long, sender long, value long",
    )
    assert rows_of(received_df) == sorted(
        (value % 50, sender, value) for sender in range(9) for value in range(200)
    )


def test_connected_components_of_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 400), 500)
    ]
    assert (
        rows_of(
            connected_components(create_small_df(spark, edges, "a long, b long"), store)
        )
        == expected
    )
    roots = find_local_roots(*np.array(edges).T, 901)
    assert [(node, root) for node, root in enumerate(roots) if node != root] == expected


def test_interim_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), interim_tables(spark) as store_interim:
        interim_df = store_interim(spark.range(3))
        part_file = Path(interim_df.inputFiles()[0].removeprefix("file://"))
        stored_df = store(interim_df)
        assert part_file.exists()
        raise ZeroDivisionError
    assert not part_file.exists() and stored_df.count() == 3


def test_store_leaves_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    store(spark.range(3).repartition("id"))
    assert spark.conf.getAll == original_conf

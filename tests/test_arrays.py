"""Tests that Arrow batch serialization is lossless for any values and any slice of a batch."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurelab.functions.arrays import (
    deserialize_batch,
    with_spooled_output,
    serialize_batch,
)

INTEGER_STRATEGY = st.one_of(
    *(st.integers(-(2**bits), 2**bits - 1) for bits in (1, 7, 8, 15, 16, 31, 63))
)
ROWS_STRATEGY = st.lists(
    st.tuples(
        INTEGER_STRATEGY,
        st.floats(allow_nan=False),
        st.lists(INTEGER_STRATEGY, max_size=4),
    ),
    min_size=1,
    max_size=8,
)
SCHEMA = pa.schema(
    {"whole": pa.int64(), "real": pa.float64(), "tokens": pa.list_(pa.int64())}
)


@settings(database=None, deadline=None)
@given(ROWS_STRATEGY, st.data())
def test_any_batch_slice_round_trips(rows, data):
    start, end = sorted(
        data.draw(st.tuples(st.integers(0, len(rows)), st.integers(0, len(rows))))
    )
    batch_slice = pa.record_batch([list(column) for column in zip(*rows)], SCHEMA)[
        start:end
    ]
    assert (
        deserialize_batch(pa.scalar(serialize_batch(batch_slice))).to_pylist()
        == batch_slice.to_pylist()
    )


def test_downcasts_integers_to_narrowest_type():
    batch = pa.record_batch(
        {
            "flag": [0, 1],
            "count": [-1, 128],
            "tokens": [[0, 29_999], []],
            "id": [0, 2**31],
        }
    )
    downcast_batch = deserialize_batch(pa.scalar(serialize_batch(batch)))
    assert downcast_batch.schema.types == [
        pa.int8(),
        pa.int16(),
        pa.list_(pa.int16()),
        pa.int64(),
    ]


def test_rejects_nulls():
    with pytest.raises(ValueError, match="Column age has nulls"):
        serialize_batch(pa.record_batch({"age": [30, None]}))


def test_spooled_task_consumes_all_input_before_yielding():
    batches = [pa.record_batch({"n": [n, n + 1]}) for n in range(3)]
    input_iter = iter(batches)
    output = with_spooled_output(iter)(input_iter)
    assert next(output) == batches[0] and next(input_iter, None) is None
    assert list(output) == batches[1:]
    assert list(with_spooled_output(iter)(iter([]))) == []

import pyarrow as pa
import pytest

from platbook.llm import batches


class Rows:
    """DataFrame stub that exposes how much input remains unread as each result is yielded."""

    def __init__(self, input_batches):
        self.unread = iter(input_batches)

    def mapInArrow(self, function, schema):
        return function(self.unread)


@pytest.mark.parametrize("waiting_bytes", [100, 2**20])
def test_buffers_results_until_input_is_consumed(monkeypatch, waiting_bytes):
    monkeypatch.setattr(batches, "WAITING_BYTES", waiting_bytes)
    input_batches = [
        pa.record_batch({"text": ["skipped", "word " * size, None]})[1:]
        for size in range(5)
    ]
    stub_df = Rows(input_batches)
    results = batches.map_in_arrow_buffered(stub_df, iter, "text string")
    first_batch = next(results)
    assert list(stub_df.unread) == []
    assert [first_batch, *results] == input_batches

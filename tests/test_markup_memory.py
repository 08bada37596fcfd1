import tracemalloc

import pyarrow as pa

from hashmark.operators.markup import Selector, _read_pages


def test_peak_python_memory_does_not_scale_with_batch_size():
    item_selector = Selector("li")

    def extract_texts(page):
        return [page.text(span) for span in page.found[item_selector]]

    def measure_peak_memory(n_pages):
        # Synthetic HTML pages.
        pages = pa.array(
            [f"<li>item {i}</li>" * 20 for i in range(n_pages)], pa.string()
        )
        tracemalloc.start()
        texts = _read_pages(
            pages, [item_selector], extract_texts, pa.list_(pa.string())
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert texts.to_pylist() == [[f"item {i}"] * 20 for i in range(n_pages)]
        return peak_bytes

    measure_peak_memory(0)
    assert measure_peak_memory(2050) < 2 * measure_peak_memory(205)

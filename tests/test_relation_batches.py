import math
import tracemalloc

import pyarrow as pa

from geosift.functions import spatial_udf


def test_relations_take_no_more_memory_for_longer_batches():
    ring = lambda i: [{"x": i + math.cos(k / 20), "y": math.sin(k / 20)} for k in range(100)]
    shape = pa.array([{"parts": [{"dim": 0, "rings": [[{"x": -9.0, "y": 0.0}]]}]}] * 3000)
    areas = pa.array([{"parts": [{"dim": 2, "rings": [ring(i) + ring(i)[:1]]}]} for i in range(3000)])
    peaks = []
    for n in (750, 3000):
        tracemalloc.start()
        found = spatial_udf._relations(areas.slice(0, n), shape.slice(0, n))
        peaks.append(tracemalloc.get_traced_memory()[1] - tracemalloc.get_traced_memory()[0])
        tracemalloc.stop()
        assert len(found) == n and not any(r["intersects"] for r in found)
    assert peaks[1] < 2 * peaks[0]

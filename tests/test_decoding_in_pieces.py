import io

import numpy as np
import pyarrow as pa

from specklepair.sources import images


def test_a_large_batch_of_files_is_decoded_in_pieces():
    buffer = io.BytesIO()
    np.save(buffer, np.full((512, 512), 7, dtype=np.uint8))
    contents = [buffer.getvalue()] * 40 + [None, b""]
    n = len(contents)
    time = pa.array([None] * n, pa.timestamp("us", tz="UTC"))
    names = pa.array([str(i) for i in range(n)])
    batch = pa.RecordBatch.from_arrays(
        [names, names, time, time, pa.array([1] * n, pa.int32()), pa.array(contents, pa.binary())],
        names=["image_id", "path", "modification_time", "arrived_at", "versions", "content"])
    out = list(images._decode_batches(iter([batch])))
    assert max(b.column("pixels").nbytes for b in out) <= 8 * images.DECODED_BYTES + 1000
    table = pa.Table.from_batches(out)
    assert table["image_id"].to_pylist() == names.to_pylist()
    assert table["error"].to_pylist() == [None] * 40 + ["empty file"] * 2
    assert all(len(p) == 512 * 512 for p in table["pixels"][:40])

"""Write named arrays to Arrow IPC files on shared storage and memory-map them from tasks."""

import uuid

import numpy as np
import pyarrow as pa

from lendmart.llm.parcels import Columns
from lendmart.llm.scratch import resolve_filesystem


def write_arrays(path: str, arrays: Columns) -> int:
    """Write the arrays and return their size in bytes. The write is atomic, so task failures and retries are safe."""
    filesystem, target_path = resolve_filesystem(path)
    temp_path = f"{target_path}.{uuid.uuid4().hex}.draft"
    lists = {
        name: pa.LargeListArray.from_arrays([0, len(values)], pa.array(values))
        for name, values in arrays.items()
    }
    batch = pa.record_batch(lists)
    filesystem.create_dir(target_path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, target_path)
    return batch.nbytes


def map_arrays(path: str) -> Columns:
    """Return zero-copy views of a file's arrays, falling back to a read if the filesystem cannot memory-map it."""
    filesystem, source_path = resolve_filesystem(path)
    with filesystem.open_input_file(source_path) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: np.asarray(batch[name].values) for name in batch.schema.names}

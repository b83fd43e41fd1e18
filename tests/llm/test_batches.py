"""Tests for worker memory retention after processing array batches."""

import platform
import subprocess
import sys
from pathlib import Path

import pytest

WORKER_SCRIPT = """
import mmap
import numpy as np
import pyarrow as pa
from riskloom.llm.batches import _in_portions

def resident():
    return int(open("/proc/self/statm").read().split()[1]) * mmap.PAGESIZE

list(_in_portions([pa.array(["text"])], 10))
before = resident()
for _ in _in_portions([pa.array(["text"])], 10):
    np.ones(2 << 20)
    survivor = [np.ones(1 << 17) for _ in range(100)][-1]
print(resident() - before)
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="Only this C library's heap can be trimmed.",
)
def test_worker_releases_temporary_array_memory():
    retained_bytes = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=Path(__file__).parents[2]
    )
    assert int(retained_bytes) < 20 << 20

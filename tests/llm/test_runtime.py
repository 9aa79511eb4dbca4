"""Test that JVM heap memory is released between operator steps."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

# Run in a subprocess because the shared session uses a different garbage collector and a fixed minimum heap size.
SESSION_SCRIPT = """
import json
from tillmart.llm.runtime import release_shuffles
from tillmart.session import build_session

flags = "-XX:+UseG1GC -XX:InitialHeapSize=800m"
spark = build_session("memory", "local[1]", {"spark.driver.memory": "1g", "spark.driver.extraJavaOptions": flags})
jvm = spark._jvm
live = jvm.java.nio.ByteBuffer.allocate(150 << 20)
spark.sparkContext._gateway.detach(jvm.java.nio.ByteBuffer.allocate(400 << 20))
release_shuffles(spark)
management = jvm.java.lang.management.ManagementFactory
heap = management.getMemoryMXBean().getHeapMemoryUsage()
options = management.getPlatformMXBean(jvm.java.lang.Class.forName("com.sun.management.HotSpotDiagnosticMXBean"))
print(json.dumps([heap.getCommitted() / heap.getUsed(), options.getVMOption("MaxHeapFreeRatio").getValue()]))
"""


def test_release_shuffles_shrinks_heap_and_preserves_jvm_options():
    repo_root = Path(__file__).parents[2]
    result = subprocess.run(
        [sys.executable, "-c", SESSION_SCRIPT],
        cwd=repo_root,
        capture_output=True,
        check=True,
        timeout=300,
    )
    committed_to_used_ratio, max_heap_free_ratio = json.loads(
        result.stdout.splitlines()[-1]
    )
    assert committed_to_used_ratio < 2
    assert max_heap_free_ratio == "70"

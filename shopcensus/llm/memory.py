"""Release the driver memory that accumulates over a long series of large query plans.

A container's memory limit counts everything the JVM holds, used or not. By default, the JVM retains
a heap over three times the size of its live objects, plus native memory once used by its compilers.
"""

import gc
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from threading import Lock

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_HOTSPOT_MXBEAN = "com.sun.management.HotSpotDiagnosticMXBean"
_COMMANDS = "com.sun.management:type=DiagnosticCommand"
_LEAST_FREE = "MinHeapFreeRatio"
_MOST_FREE = "MaxHeapFreeRatio"
# VM options are global to the JVM, so only one thread at a time may change and restore them.
_VM_OPTIONS_LOCK = Lock()


def _flush_py4j_references(spark: SparkSession) -> None:
    """Release JVM objects that Python no longer references, avoiding Py4J's delay of 1s or more."""
    gc.collect()
    pending = getattr(
        spark.sparkContext._gateway._gateway_client, "finalizer_deque", ()
    )
    # Py4J's finalizer thread may pop the last entry first.
    with suppress(IndexError):
        while pending:
            client, target_id = pending.pop()
            client.garbage_collect_object(target_id, enqueue=False)


@contextmanager
def _minimize_free_heap(spark: SparkSession) -> Iterator[None]:
    """Temporarily make garbage collection shrink the heap to the JVM's minimum free ratio."""
    lang = spark._jvm.java.lang
    mxbean = lang.management.ManagementFactory.getPlatformMXBean(
        lang.Class.forName(_HOTSPOT_MXBEAN)
    )
    min_ratio, max_ratio = (
        mxbean.getVMOption(name).getValue() for name in (_LEAST_FREE, _MOST_FREE)
    )
    mxbean.setVMOption(_MOST_FREE, min_ratio)
    try:
        yield
    finally:
        mxbean.setVMOption(_MOST_FREE, max_ratio)


def _trim_native_heap(spark: SparkSession) -> str:
    """Release the JVM's freed native memory to the operating system and return the JVM's report."""
    jvm, lang = spark._jvm, spark._jvm.java.lang
    arguments = spark.sparkContext._gateway.new_array(lang.Object, 4)
    arguments[0], arguments[1] = (
        jvm.javax.management.ObjectName(_COMMANDS),
        "systemTrimNativeHeap",
    )
    # Py4J cannot resolve this method on the object itself, so look it up on the interface.
    methods = lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return invoke.invoke(
        lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def release_plans(spark: SparkSession) -> None:
    """Free the plans, generated classes and broadcasts of steps that are already materialized.

    Spark cleans these up only after a garbage collection, which it triggers just every 30 minutes.
    The memory is returned to the operating system if the JVM supports it; otherwise only GC runs.
    """
    _flush_py4j_references(spark)
    with _VM_OPTIONS_LOCK, ExitStack() as stack:
        with suppress(Py4JError, PySparkException):
            stack.enter_context(_minimize_free_heap(spark))
        spark._jvm.System.gc()
    with suppress(Py4JError, PySparkException):
        _trim_native_heap(spark)

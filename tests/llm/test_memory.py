"""Test that the driver releases memory used by completed steps."""

from shopcensus.llm import memory


def measure_heap_after_burst(spark, run_gc):
    spark._jvm.java.lang.StringBuilder(2**30).trimToSize()
    run_gc()
    return spark._jvm.Runtime.getRuntime().totalMemory()


def test_release_plans_shrinks_heap_more_than_subsequent_plain_gc(spark):
    heap_after_release = measure_heap_after_burst(
        spark, lambda: memory.release_plans(spark)
    )
    assert heap_after_release < 0.8 * measure_heap_after_burst(
        spark, spark._jvm.System.gc
    )


def test_release_plans_trims_native_heap(spark, monkeypatch):
    reports = []
    original_trim = memory._trim_native_heap
    monkeypatch.setattr(
        memory, "_trim_native_heap", lambda arg: reports.append(original_trim(arg))
    )
    memory.release_plans(spark)
    assert len(reports) == 1 and reports[0]


def test_release_plans_runs_gc_when_jvm_features_are_unsupported(spark, monkeypatch):
    monkeypatch.setattr(memory, "_MOST_FREE", "NoSuchOption")
    monkeypatch.setattr(memory, "_COMMANDS", "nowhere:type=Nothing")
    gc_beans = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    gc_count_before = sum(bean.getCollectionCount() for bean in gc_beans)
    memory.release_plans(spark)
    assert sum(bean.getCollectionCount() for bean in gc_beans) > gc_count_before


def test_unreferenced_plan_is_freed_by_first_release(spark):
    for num_rows in range(3):
        plan_ref = spark._jvm.java.lang.ref.WeakReference(spark.range(num_rows)._jdf)
        memory.release_plans(spark)
        assert plan_ref.get() is None

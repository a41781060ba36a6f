"""Spark session performance tuning. Nothing here affects query results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

RECOMMENDED_CONF = {
    # The JVM does not JIT-compile methods over 8000 bytes, and whole-stage codegen for 30 to 100 feature columns
    # exceeds that. With this limit Spark falls back to smaller methods instead of running interpreted bytecode.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # The indicator panel alone generates about enough classes to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

WRITE_CONF = {
    HUGE_METHOD_LIMIT_KEY: RECOMMENDED_CONF[HUGE_METHOD_LIMIT_KEY],
    # Without this, shuffle files from a completed write stay on disk until the next JVM garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Bars take over 10x their on-disk size in a hash aggregate, so larger input partitions would spill.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def session_builder(app_name: str = "barloom") -> SparkSession.Builder:
    """Return a session builder with the recommended configuration."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONF)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def codegen_method_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the recommended codegen method limit for the duration of a write, unless the session already sets one."""
    return _temporary_conf_defaults(
        spark, {HUGE_METHOD_LIMIT_KEY: RECOMMENDED_CONF[HUGE_METHOD_LIMIT_KEY]}
    )


def temporary_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply ``WRITE_CONF`` for the duration of a write, without overriding keys the session already sets."""
    return _temporary_conf_defaults(spark, WRITE_CONF)


def release_freed_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the OS and return whether the call succeeded.

    Compiling generated code for hundreds of plans leaves the allocator holding unused memory that still counts
    against a container's limit. Equivalent to ``jcmd System.trim_native_heap``, which not every JVM supports.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    try:
        invoke_args = new_array(jvm.java.lang.Object, 4)
        invoke_args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        # Py4J cannot access the concrete class of ``mbean_server``, so use reflection on its public interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        next(method for method in methods if method.getName() == "invoke").invoke(
            mbean_server, invoke_args
        )
    except (Py4JError, PySparkException):
        return False
    return True


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent actions concurrently so that small ones do not leave the cluster idle."""
    with temporary_write_conf(spark), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

"""Cache Py4J class and method lookups to reduce round trips to the JVM.

PySpark resolves the JVM class and method again on every column function call. The results never change, yet these
lookups account for half of all round trips during plan construction and a quarter of a small job's runtime.
"""

from py4j.java_gateway import JavaClass, JavaMember, JVMView
from pyspark.sql import SparkSession


class _CachingJavaClass(JavaClass):
    def __getattr__(self, name: str):
        attr = super().__getattr__(name)
        # Cache only methods, since the value of a static field may change.
        if isinstance(attr, JavaMember):
            vars(self)[name] = attr
        return attr


class _CachingJVMView(JVMView):
    def __getattr__(self, name: str):
        attr = super().__getattr__(name)
        if isinstance(attr, JavaClass):
            attr.__class__ = _CachingJavaClass
            vars(self)[name] = attr
        return attr


def enable_jvm_lookup_cache(spark: SparkSession) -> None:
    """Patch the session's JVM view to cache resolved classes and static methods."""
    spark._jvm.__class__ = _CachingJVMView

"""Map web requests to services by host name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.functions.addresses import url_host
from medialytics.operators.joins import lookup_join
from medialytics.sources.logs import ACCESS_LOG, lines_of

URL_MARKER = " url="


def route_requests(logs: DataFrame, routes: DataFrame) -> DataFrame:
    """Deduplicate logged requests, extract their host, and left join them to routes on an exact host match."""
    requests = (
        lines_of(logs, ACCESS_LOG)
        .filter(F.col("message").contains(URL_MARKER))
        .select(
            "line_id",
            F.regexp_extract("message", f"{URL_MARKER}([^ ]*)", 1).alias("url"),
        )
        .distinct()
        .withColumn("host", url_host(F.col("url")))
    )
    return lookup_join(requests, routes, ["host"]).withColumn(
        "matched", F.col("service").isNotNull()
    )

"""Groups of projects that cover people of similar citizenships."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.errors import GapcubeError
from gapcube.scratch import materialize, materialize_counting

MAX_ITERATIONS = 1000

# K-means can lose a cluster on the way; it is then started again from the next seed.
MAX_INITIALIZATIONS = 20

# The seed picks the starting centres by their position, so the points are laid out by their content
# and number alone, whatever the cluster's size.
POINTS_PER_PARTITION = 10_000


def citizenship_profiles(
    sitelinks: DataFrame, citizenships: DataFrame, min_people: int
) -> DataFrame:
    """Per project of one fill, its ``people`` with a country and ``shares``, a map from country to its share."""
    links = sitelinks.groupBy("human_id").agg(
        F.collect_set("sitelink").alias("sitelinks")
    )
    countries = citizenships.groupBy("human_id").agg(
        F.collect_set("country").alias("countries")
    )
    people = links.join(countries.hint("merge"), "human_id")
    return (
        people.selectExpr("sitelinks", "posexplode(countries) AS (nth, country)")
        .selectExpr("explode(sitelinks) AS sitelink", "nth", "country")
        .groupBy("sitelink", "country")
        .agg(F.expr("count(*) AS citizens"), F.expr("count_if(nth = 0) AS people"))
        .groupBy("sitelink")
        .agg(
            F.expr("sum(people) AS people"),
            F.expr("sum(citizens) AS citizens"),
            F.expr(
                "map_from_entries(collect_list(struct(country, citizens))) AS counts"
            ),
        )
        .filter(f"people >= {min_people:d}")
        .selectExpr(
            "sitelink",
            "people",
            "transform_values(counts, (country, n) -> n / citizens) AS shares",
        )
    )


def cluster_profiles(projects: DataFrame, clusters: int) -> DataFrame:
    """Converged k-means on the projects' shares, with the same outcome in every run.

    Adds ``cluster_name``, the cluster's first code, and the ``distance`` to the cluster's mean. There
    are fewer clusters only if there are fewer distinct profiles.
    """
    projects = materialize(projects)
    countries = projects.selectExpr("explode(map_keys(shares)) AS country").agg(
        F.sort_array(F.collect_set("country"))
    )
    projects = projects.withColumn("countries", countries.scalar()).selectExpr(
        "sitelink",
        "people",
        "transform(countries, country -> coalesce(shares[country], 0D)) AS profile",
    )
    points, distinct = materialize_counting(
        projects.groupBy("profile").agg(
            F.min("sitelink").alias("first_code"), F.count("*").alias("weight")
        )
    )
    if distinct > clusters:
        assigned = _fit_k_means(points, clusters, distinct)
    else:
        assigned = points.selectExpr("*", "first_code AS cluster")
    means = (
        assigned.selectExpr(
            "cluster", "first_code", "weight", "posexplode(profile) AS (axis, share)"
        )
        .groupBy("cluster", "axis")
        .agg(
            F.min("first_code").alias("first_code"),
            F.expr("sum(weight * share) / sum(weight) AS share"),
        )
        .groupBy("cluster")
        .agg(
            F.min("first_code").alias("cluster_name"),
            F.expr("sort_array(collect_list(struct(axis, share))).share AS mean"),
        )
    )
    distance = "sqrt(aggregate(zip_with(profile, mean, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x))"
    placed = assigned.join(means, "cluster").selectExpr(
        "profile", "cluster_name", f"{distance} AS distance"
    )
    return projects.join(placed, "profile").drop("profile")


def _fit_k_means(points: DataFrame, clusters: int, size: int) -> DataFrame:
    laid_out = points.repartition(
        size // POINTS_PER_PARTITION + 1, "first_code"
    ).sortWithinPartitions("first_code")
    features = laid_out.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(
        k=clusters,
        weightCol="weight",
        predictionCol="cluster",
        tol=0.0,
        maxIter=MAX_ITERATIONS,
    )
    for seed in range(MAX_INITIALIZATIONS):
        model = k_means.setSeed(seed).fit(features)
        if (
            model.summary.numIter < MAX_ITERATIONS
            and sum(map(bool, model.summary.clusterSizes)) == clusters
        ):
            return model.transform(features).drop("features")
    raise GapcubeError(
        f"k-means has not found {clusters} non-empty clusters in {MAX_INITIALIZATIONS} starts"
    )

"""Small hand-made inputs that tell the look-alike queries apart.

All rows here are made up for the tests.  The directory holds a duplicated id
(b1, b5), an id without reviews (b3), "CA" outside a state (b4), a stray
quote (b5), an empty last field (b6) and an id with two addresses (b7);
reviews name an id absent from the directory (b9) and repeat two pairs.
"""

from __future__ import annotations

import pytest

from rateweave.operators.clustering import cluster_means, kmeans_assign, kmeans_fit
from rateweave.plans import directory, ranking, regions
from rateweave.sources.schemas import BUSINESSES, REVIEWS

BUSINESS_ROWS = [
    ("b1", "1 Oak StPalo Alto, CA 94301", "List(Cafes, Food)"),
    ("b1", "1 Oak StPalo Alto, CA 94301", "List(Cafes, Food)"),
    ("b2", "2 Quad WayStanford, CA 94305", "List(Books)"),
    ("b3", "3 Elm StPALO ALTO, CA 94304", "List()"),
    ("b4", "4 CAMPUS DrAustin, TX 78705", "List(Diner (Classic), Food)"),
    ("b5", '"5 River RdCambridge, MA 02139', "List(Pizza)"),
    ("b5", '"5 River RdCambridge, MA 02139', "List(Pizza)"),
    ("b6", "6 Ash StPalo Alto, CA 94306", ""),
    ("b7", "7 Stanford AvePalo Alto, CA 94306", "List(Gyms)"),
    ("b7", "7 Bay StOakland, CA 94607", "List(Gyms)"),
]
REVIEW_ROWS = [
    ("r1", "u1", "b1", 5.0), ("r2", "u2", "b1", 4.0), ("r3", "u1", "b2", 4.0), ("r4", "u1", "b2", 4.0),
    ("r5", "u3", "b4", 2.0), ("r6", "u2", "b5", 5.0), ("r7", "u2", "b5", 3.0), ("r8", "u3", "b9", 5.0),
    ("r9", "u4", "b7", 1.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(BUSINESS_ROWS, BUSINESSES), spark.createDataFrame(REVIEW_ROWS, REVIEWS)


def ids(df, col="business_id"):
    return sorted(r[col] for r in df.collect())


def test_address_filters(tables):
    b, _ = tables
    assert ids(directory.business_ids_at(b)) == ["b1", "b6", "b7"]
    assert ids(directory.business_matches_at(b)) == ["b1", "b1", "b7"]
    assert ids(directory.search_businesses(b, "palo alto")) == ["b1", "b3", "b6", "b7"]
    assert ids(directory.search_businesses(b, "PALO ALTO")) == ["b1", "b3", "b6", "b7"]


def test_rankings(tables):
    b, r = tables
    top = [(x.business_id, x.avg_stars) for x in ranking.top_rated(r, 10).collect()]
    assert top == [("b9", 5.0), ("b1", 4.5), ("b2", 4.0), ("b5", 4.0), ("b4", 2.0), ("b7", 1.0)]
    details = {x.business_id: x.full_address for x in ranking.top_rated_details(r, b, 10).collect()}
    assert sorted(details) == ["b1", "b2", "b4", "b5", "b7"] and details["b7"].startswith("7 Bay")
    inner = ids(ranking.top_rated_inner(r, b, 10))
    assert inner == ["b1", "b2", "b4", "b5", "b7", "b7"]
    left = {x.business_id: (x.full_address, x.categories) for x in ranking.top_rated_left(r, b, 10).collect()}
    assert left["b9"] == ("", "") and left["b7"][0].startswith("7 Stanford") and len(left) == 6
    outer = [(x.business_id, x.avg_stars, x.full_address) for x in ranking.top_rated_outer(r, b, 10).collect()]
    assert [o[0] for o in outer] == ["b9", "b1", "b2", "b5", "b4", "b7", "b3"]
    assert outer[0][2] == "" and outer[-1][1] == 0.0


def test_review_lookups(tables):
    b, r = tables
    at = sorted((x.user_id, x.stars) for x in directory.ratings_at(r, b).collect())
    assert at == [("u1", 4.0), ("u1", 4.0), ("u4", 1.0)]
    lookup = sorted((x.user_id, x.stars) for x in directory.ratings_at_lookup(r, b).collect())
    assert lookup == [("u1", 4.0), ("u1", 4.0), ("u4", 1.0)]


def test_regions(tables):
    b, r = tables
    region = [(x.business_id, x.avg_stars, len(x.addresses)) for x in regions.top_rated_in_region(r, b).collect()]
    assert region == [("b1", 4.5, 4), ("b2", 4.0, 2), ("b7", 1.0, 2)]
    joined = [(x.business_id, x.n_rows) for x in regions.most_joined_outside_region(r, b).collect()]
    assert joined == [("b5", 4), ("b4", 1)]
    bags = sorted((x.business_id, len(x.reviews), len(x.businesses))
                  for x in regions.reviews_with_businesses(r, b).collect())
    assert bags == [("b1", 2, 0), ("b2", 2, 0), ("b4", 1, 1), ("b5", 2, 2), ("b7", 1, 0)]
    reviewed = [(x.business_id, x.n_reviews) for x in regions.most_reviewed_outside_region(r, b).collect()]
    assert reviewed == [("b5", 2)]


def test_cogroup_sizes_law(tables):
    b, r = tables
    sizes = regions.cogroup_bag_sizes(r, b).collect()
    kept = [row for row in BUSINESS_ROWS if ", CA" not in row[1]]
    inner = sum(1 for rv in REVIEW_ROWS for bz in kept if rv[2] == bz[0])
    assert sum(x.n_reviews * x.n_business_rows for x in sizes) == inner


def test_doubling_directory(spark, tables):
    b, r = tables
    doubled = b.unionAll(b)
    once = {x.business_id: x.n_rows for x in regions.most_joined_outside_region(r, b).collect()}
    twice = {x.business_id: x.n_rows for x in regions.most_joined_outside_region(r, doubled).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}
    assert (regions.most_reviewed_outside_region(r, b).collect()
            == regions.most_reviewed_outside_region(r, doubled).collect())


def test_kmeans_fixture(spark):
    rows = [("1", [1.0, 2.0, 3.0]), ("2", [2.0, 4.0, 6.0]), ("3", [3.0, 2.0, 1.0]), ("4", [2.0, 2.0, 2.0]),
            ("11", [9.0, 9.0, 12.0])]
    points = spark.createDataFrame(rows, "item_id string, features array<double>")
    model = kmeans_fit(points, k=2)
    assert model.centroids[0] == pytest.approx([2.0, 2.5, 3.0]) and model.centroids[1] == pytest.approx([9, 9, 12])
    one = kmeans_assign(points, [[1.0, 2.0, 3.0], [99.0, 99.0, 99.0]])
    means, _ = cluster_means(one, 2, 3)
    assert means[1] == [0.0, 0.0, 0.0]
    with pytest.raises(ValueError):
        kmeans_fit(points, k=6)

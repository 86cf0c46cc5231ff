"""Jobs checked against brute-force versions and structural properties on the stored tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from inmuebla.operators import cleaning as C
from inmuebla.operators import grids
from inmuebla.plans import cleaning, maps, reports


def test_duplicate_groups_match_union_find(spark, small):
    rows = cleaning.harmonized_sites(spark, small).collect()
    parent = {r.row_seq: r.row_seq for r in rows}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_key = defaultdict(list)
    for r in rows:
        if r.id_offer is not None:
            by_key[("id", r.source, r.id_offer)].append(r.row_seq)
        if None not in (r.desc_good, r.municipio, r.surface_grnd, r.colonia):
            by_key[("c", r.desc_good, r.municipio, r.surface_grnd, r.colonia)].append(r.row_seq)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for r in rows:
        comp[find(r.row_seq)].append(r.row_seq)
    want = {(s, min(m), len(m)) for m in comp.values() if len(m) >= 2 for s in m}
    got = {(r.row_seq, r.group_id, r.group_size) for r in reports.duplicate_offer_groups(spark, small).collect()}
    assert got == want


def test_adaptive_leaves_partition_points(spark, medium):
    sales = cleaning.validated_sales(spark, medium)
    frame = maps.grid_frame(spark, medium)
    leaves = maps.adaptive_grid_leaves(spark, medium).collect()
    in_grid = {r.year: r.n for r in grids.with_cells(sales, frame, 2000).groupBy("year").agg(F.count("*").alias("n")).collect()}
    total = defaultdict(int)
    squares = defaultdict(list)
    for r in leaves:
        total[r.year] += r.nb_points
        s = r.cell_size
        squares[r.year].append((r.ix * s, r.iy * s, s))
    assert dict(total) == in_grid
    for year, sq in squares.items():
        sq.sort()
        for i, (x, y, s) in enumerate(sq):
            for (x2, y2, s2) in sq[i + 1:]:
                if x2 >= x + s:
                    break
                assert not (x2 < x + s and x < x2 + s2 and y2 < y + s and y < y2 + s2), (year, x, y, s, x2, y2, s2)


def test_dedup_is_idempotent(spark, medium):
    once = C.keep_first(cleaning.all_listings(spark, medium), ["id_offer"])
    twice = C.keep_first(once, ["id_offer"])
    assert sorted(once.select("source", "row_seq").collect()) == sorted(twice.select("source", "row_seq").collect())


def test_larger_tolerance_never_rejects_more(spark, small):
    listings = cleaning.all_listings(spark, small)
    mun = cleaning.municipality_layer(spark, small)
    n = [C.clean_validate(listings, mun, C.CleaningRules(tolerance=t)).count() for t in (0.0, 500.0, 5000.0)]
    assert n[0] <= n[1] <= n[2]


def test_rejected_and_survivors_partition_input(spark, small):
    steps = cleaning.cleaning_steps(spark, small)
    survivors = {(r.source, r.row_seq) for r in cleaning.validated_sales(spark, small).collect()}
    rejected = {(r.source, r.row_seq) for r in cleaning.rejected_offers(spark, small).collect()}
    assert not survivors & rejected
    assert len(survivors) + len(rejected) == steps.count() == cleaning.all_listings(spark, small).count()


def test_regular_grid_counts_add_up(spark, small):
    m = maps.regular_grid_maps(spark, small).where("metric = 'nb_offers'")
    sums = {(r.year, r.cell_size): r.n for r in m.groupBy("year", "cell_size").agg(F.sum("nb_offers").alias("n")).collect()}
    sales = cleaning.validated_sales(spark, small)
    frame = maps.grid_frame(spark, small)
    for (year, size), n in sums.items():
        assert n == grids.with_cells(sales.where(F.col("year") == year), frame, size).count()


def test_class_histogram_sums_to_cells(spark, small):
    h = maps.class_histogram(spark, small).groupBy("year", "cell_size", "metric").agg(F.sum("n_cells").alias("n"))
    m = maps.regular_grid_maps(spark, small).groupBy("year", "cell_size", "metric").count()
    assert sorted(h.collect()) == sorted(m.collect())


def _recursive_leaves(points, x0, y0, nx, ny, size, size_min, split_at):
    """The quadtree by its recursive definition, in plain Python."""
    out = []

    def visit(ix, iy, s, pts):
        if len(pts) >= split_at and s > size_min:
            half = s / 2
            for cx in (0, 1):
                for cy in (0, 1):
                    kx, ky = 2 * ix + cx, 2 * iy + cy
                    sub = [(x, y) for x, y in pts if int((x - x0) // half) == kx and int((y - y0) // half) == ky]
                    visit(kx, ky, half, sub)
        elif pts:
            out.append((int(s), ix, iy, len(pts)))

    cells = defaultdict(list)
    for x, y in points:
        ix, iy = int((x - x0) // size), int((y - y0) // size)
        if 0 <= ix < nx and 0 <= iy < ny:
            cells[(ix, iy)].append((x, y))
    for (ix, iy), pts in cells.items():
        visit(ix, iy, size, pts)
    return sorted(out)


def test_adaptive_grid_equals_recursive_model(spark, data_root):
    import math

    d = f"{data_root}/sf0.1"
    f = maps.grid_frame(spark, d).first()
    nx, ny = math.ceil((f.x1 - f.x0) / 2000), math.ceil((f.y1 - f.y0) / 2000)
    pts = [(r.x, r.y) for r in cleaning.validated_sales(spark, d).where("year = 2023").select("x", "y").collect()]
    want = _recursive_leaves(pts, f.x0, f.y0, nx, ny, 2000, 500, 20)
    got = sorted((r.cell_size, r.ix, r.iy, r.nb_points)
                 for r in maps.adaptive_grid_leaves(spark, d).where("year = 2023").collect())
    assert {s for s, *_ in want} == {2000, 1000, 500}
    assert got == want


def test_components_on_a_long_chain(spark):
    from inmuebla.operators.components import connected_components

    # A path of 60 rows, each sharing a key with the next, numbered in scrambled order.
    n = 60
    ids = [(i * 7919) % 1009 for i in range(n)]
    links = [(ids[i], i) for i in range(n)] + [(ids[i], i - 1) for i in range(1, n)]
    df = spark.createDataFrame(links, "node bigint, key bigint")
    got = {r.node: r.group_id for r in connected_components(df, "node", "key").collect()}
    assert set(got.values()) == {min(ids)} and len(got) == n

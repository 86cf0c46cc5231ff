"""Spatial joins, zone maps and grid maps restated as DuckDB SQL, for the tests.

Geometry is relational here: boundary layers are unnested into projected vertices and edges,
points meet candidate zones through a bounding-box join, and containment is a crossing-count
parity per part plus a minimum edge distance, aggregated per (point, zone).
"""

from __future__ import annotations

from inmuebla import config
from inmuebla.plans.cleaning_sql import ACCENTS, VALIDATED_SALES_SQL, _d, _project, cleaned_sql

_VX, _VY = _project("v.x", "v.y")
EPS = _d(config.TOUCH_EPS_M)

LAYERS = {
    "MUN": ("municipalities", "cvegeo", f"upper(translate(upper(nomgeo), {ACCENTS}))"),
    "COL": ("neighborhoods", "CAST(col_id AS VARCHAR)", f"upper(translate(upper(sett_name), {ACCENTS}))"),
    "TRACT": ("tracts", "cvegeo", "NULL::VARCHAR"),
}


def layer_ctes(layer: str) -> str:
    """CTEs ``zv`` (vertices), ``ze`` (edges), ``zb`` (bounds) and ``za`` (areas) of one layer."""
    table, key, name = LAYERS[layer]
    return f"""
zv AS (
  SELECT {key} AS zone_id, {name} AS name, p_i, r_i, v_i, {_VX} AS x, {_VY} AS y
  FROM {table}, unnest(polygons) WITH ORDINALITY AS pp(part, p_i),
       unnest(part) WITH ORDINALITY AS rr(ring, r_i), unnest(ring) WITH ORDINALITY AS vv(v, v_i)),
zl AS (
  SELECT *, lead(x) OVER w AS x2, lead(y) OVER w AS y2,
         first_value(x) OVER w0 AS rx0, first_value(y) OVER w0 AS ry0
  FROM zv WINDOW w AS (PARTITION BY zone_id, p_i, r_i ORDER BY v_i),
                 w0 AS (PARTITION BY zone_id, p_i, r_i ORDER BY v_i ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
ze AS (SELECT zone_id, p_i, x AS x1, y AS y1, x2, y2 FROM zl WHERE x2 IS NOT NULL AND (x <> x2 OR y <> y2)),
zb AS (SELECT zone_id, any_value(name) AS name, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
       FROM zv GROUP BY zone_id),
ring_area AS (
  SELECT zone_id, p_i, r_i, abs(sum((x - rx0) * (y2 - ry0) - (x2 - rx0) * (y - ry0))) / 2.0 AS a
  FROM zl WHERE x2 IS NOT NULL GROUP BY zone_id, p_i, r_i),
za AS (
  SELECT zone_id, sum(CASE WHEN r_i = 1 THEN a ELSE -a END) AS area_m2 FROM ring_area GROUP BY zone_id)"""


def hits_cte(points: str) -> str:
    """CTE ``hits(source, row_seq, zone_id)``: zones containing or touching each point of ``points``."""
    return f"""
cand AS (
  SELECT p.source, p.row_seq, p.x AS px, p.y AS py, zb.zone_id
  FROM ({points}) p JOIN zb ON p.x >= zb.xmin - {EPS} AND p.x <= zb.xmax + {EPS}
                         AND p.y >= zb.ymin - {EPS} AND p.y <= zb.ymax + {EPS}),
per_part AS (
  SELECT c.source, c.row_seq, c.zone_id, e.p_i,
    sum(CASE WHEN ((e.y1 > c.py) <> (e.y2 > c.py)) AND c.px < (e.x2 - e.x1) * (c.py - e.y1) / (e.y2 - e.y1) + e.x1
        THEN 1 ELSE 0 END) % 2 = 1 AS inside,
    min(sqrt(pow(c.px - (e.x1 + t * (e.x2 - e.x1)), 2) + pow(c.py - (e.y1 + t * (e.y2 - e.y1)), 2))) AS dist
  FROM cand c JOIN ze e USING (zone_id),
  LATERAL (SELECT greatest(0.0, least(1.0, ((c.px - e.x1) * (e.x2 - e.x1) + (c.py - e.y1) * (e.y2 - e.y1))
                  / ((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))) AS t)
  GROUP BY ALL),
hits AS (
  SELECT source, row_seq, zone_id FROM per_part GROUP BY source, row_seq, zone_id
  HAVING bool_or(inside) OR min(dist) <= {EPS})"""


POINTS_IN_MUNICIPALITIES_SQL = f"""
WITH {layer_ctes('MUN')}, {hits_cte(VALIDATED_SALES_SQL)}
SELECT source, row_seq, zone_id FROM hits
"""

LOCATE_NEIGHBORHOODS_SQL = f"""
WITH {layer_ctes('COL')}, {hits_cte(VALIDATED_SALES_SQL)},
named AS (SELECT h.source, h.row_seq, CAST(h.zone_id AS BIGINT) AS id, zb.name FROM hits h JOIN zb USING (zone_id))
SELECT s.source, s.row_seq,
  coalesce(list(n.id ORDER BY n.id, n.name) FILTER (WHERE n.id IS NOT NULL), []) AS col_ids,
  coalesce(list(n.name ORDER BY n.id, n.name) FILTER (WHERE n.id IS NOT NULL), []) AS col_names
FROM ({VALIDATED_SALES_SQL}) s LEFT JOIN named n USING (source, row_seq)
GROUP BY s.source, s.row_seq
"""

DECLARED_VS_LOCATED_SQL = f"""
WITH {layer_ctes('MUN')}, {hits_cte(cleaned_sql('V', config.SALE_PRICE_FLOOR))},
c AS ({cleaned_sql('V', config.SALE_PRICE_FLOOR)})
SELECT c.year, c.municipio AS declared, coalesce(zb.name, 'NONE') AS located, count(*) AS n
FROM c LEFT JOIN hits h USING (source, row_seq) LEFT JOIN zb USING (zone_id)
GROUP BY ALL
"""

SIXTHS = "[1.0/6, 2.0/6, 3.0/6, 4.0/6, 5.0/6]"


def zone_map_sql(layer: str, nb_min: int) -> str:
    return f"""
WITH {layer_ctes(layer)}, {hits_cte(VALIDATED_SALES_SQL)},
s AS ({VALIDATED_SALES_SQL}),
st AS (
  SELECT s.year, h.zone_id, count(*) AS nb_offers, sum(price) / count(*) AS avg_price,
         sum(surface_grnd) / count(*) AS avg_surf
  FROM s JOIN hits h USING (source, row_seq) GROUP BY s.year, h.zone_id HAVING count(*) >= {nb_min}),
m AS (
  SELECT st.*, zb.name, za.area_m2, avg_price / avg_surf AS price_m2, nb_offers * 1e6 / za.area_m2 AS offers_km2
  FROM st JOIN zb USING (zone_id) JOIN za USING (zone_id)),
b AS (SELECT year, list_transform(quantile_cont(price_m2, {SIXTHS}), lambda q: round_even(q, -2)) AS br FROM m GROUP BY year)
SELECT year, zone_id, name, nb_offers, avg_price, avg_surf, area_m2, price_m2, offers_km2,
  (len(list_filter(br, lambda q: q <= price_m2)) + 1)::INTEGER AS class_id
FROM m JOIN b USING (year)
"""


MUNICIPALITY_MAPS_SQL = zone_map_sql("MUN", config.MUN_NB_MIN)
TRACT_MAPS_SQL = zone_map_sql("TRACT", config.TRACT_NB_MIN)
NEIGHBORHOOD_MAPS_SQL = zone_map_sql("COL", config.COL_NB_MIN)

# ---------------------------------------------------------------------------------------------
# Grids
# ---------------------------------------------------------------------------------------------

FRAME_CTE = f"""
fv AS (SELECT {_VX} AS x, {_VY} AS y FROM municipalities, unnest(flatten(flatten(polygons))) AS u(v)),
f AS (SELECT min(x) AS x0, min(y) AS y0, max(x) AS x1, max(y) AS y1 FROM fv)"""

ROUND_DIGITS = ("CASE metric WHEN 'avg_price' THEN -2 WHEN 'avg_surf' THEN -2 WHEN 'price_m2' THEN -2 "
                "WHEN 'nb_offers' THEN 0 WHEN 'offers_km2' THEN 0 ELSE 4 END")


def cells_cte(name: str, points: str, size: int, by: str = "year") -> str:
    """CTE ``name``: market metrics per occupied cell of side ``size``, per ``by``."""
    s = float(size)
    return f"""
{name} AS (
  SELECT {by}, ix, iy, {int(size)} AS cell_size, count(*) AS nb_offers,
    sum(price) / count(*) AS avg_price, sum(surface_grnd) / count(*) AS avg_surf,
    (sum(price) / count(*)) / (sum(surface_grnd) / count(*)) AS price_m2,
    count(*) * 1e6 / {s * s} AS offers_km2,
    count(*) FILTER (WHERE type = '{config.TYPE_LAND}') / count(*) AS part_ter,
    count(*) FILTER (WHERE type = '{config.TYPE_FLAT}') / count(*) AS part_dep,
    count(*) FILTER (WHERE type = '{config.TYPE_HOUSE}') / count(*) AS part_cas
  FROM (SELECT p.*, floor((p.x - f.x0) / {s})::BIGINT AS ix, floor((p.y - f.y0) / {s})::BIGINT AS iy,
               ceil((f.x1 - f.x0) / {s}) AS nx, ceil((f.y1 - f.y0) / {s}) AS ny
        FROM ({points}) p, f)
  WHERE ix >= 0 AND ix < nx AND iy >= 0 AND iy < ny
  GROUP BY {by}, ix, iy)"""


LONG = " UNION ALL ".join(
    f"SELECT year, cell_size, ix, iy, nb_offers, '{m}' AS metric, {m}::DOUBLE AS value FROM cells"
    for m in ("nb_offers", "avg_price", "avg_surf", "price_m2", "offers_km2", "part_ter", "part_dep", "part_cas"))

REGULAR_GRID_MAPS_SQL = f"""
WITH {FRAME_CTE}, {cells_cte('c2', VALIDATED_SALES_SQL, 2000)}, {cells_cte('c1', VALIDATED_SALES_SQL, 1000)},
cells AS (SELECT * FROM c2 UNION ALL SELECT * FROM c1),
long AS ({LONG}),
b AS (SELECT year, cell_size, metric, quantile_cont(value, {SIXTHS}) AS br FROM long GROUP BY ALL)
SELECT year::INTEGER AS year, cell_size::INTEGER AS cell_size, ix, iy, nb_offers, metric, value,
  (len(list_filter(list_transform(br, lambda q: round_even(q, {ROUND_DIGITS})), lambda q: q <= value)) + 1)::INTEGER AS class_id
FROM long JOIN b USING (year, cell_size, metric)
"""

QUANTILE_BREAKS_SQL = f"""
WITH {FRAME_CTE}, {cells_cte('c2', VALIDATED_SALES_SQL, 2000)},
cells AS (SELECT * FROM c2),
long AS ({LONG}),
q AS (SELECT year, metric, quantile_cont(value, [0.0, 1.0/6, 2.0/6, 3.0/6, 4.0/6, 5.0/6, 1.0]) AS br
      FROM long GROUP BY year, metric)
SELECT year::INTEGER AS year, metric, (k - 1)::INTEGER AS k, br[k] AS break_value,
  round_even(br[k], {ROUND_DIGITS}) AS break_rounded
FROM q, range(1, 8) AS r(k)
"""

HOUSE_PRICE_M2_GRID_SQL = f"""
WITH {FRAME_CTE},
{cells_cte('cells', f"SELECT * FROM ({VALIDATED_SALES_SQL}) WHERE year = 2023 AND type = '{config.TYPE_HOUSE}'",
           2000)},
b AS (SELECT list_transform(quantile_cont(price_m2, {SIXTHS}), lambda q: round_even(q, -2)) AS br FROM cells),
k AS (SELECT cells.*, br, len(list_filter(br, lambda q: q <= price_m2)) + 1 AS cid FROM cells, b)
SELECT ix, iy, nb_offers, avg_price, avg_surf, price_m2,
  (CASE WHEN nb_offers < 3 THEN 0 ELSE cid END)::INTEGER AS class_id,
  CASE WHEN nb_offers < 3 THEN '{config.MASKED_LABEL}'
       WHEN cid = 1 THEN '1. Moins de ' || CAST(br[1] AS BIGINT) || ' $/m²'
       WHEN cid = 6 THEN '6. Plus de ' || CAST(br[5] AS BIGINT) || ' $/m²'
       ELSE CAST(cid AS VARCHAR) || '. Entre ' || CAST(br[cid - 1] AS BIGINT) || ' et ' || CAST(br[cid] AS BIGINT) || ' $/m²' END
    AS class_label
FROM k
"""

MAKE_GRID_SQL = f"""
WITH {FRAME_CTE},
n AS (SELECT x0, y0, ceil((x1 - x0) / 2000.0)::BIGINT AS nx, ceil((y1 - y0) / 2000.0)::BIGINT AS ny FROM f)
SELECT iy * nx + ix + 1 AS grid_id, ix, iy, x0 + ix * 2000.0 AS xmin, y0 + iy * 2000.0 AS ymin,
  x0 + ix * 2000.0 + 2000.0 AS xmax, y0 + iy * 2000.0 + 2000.0 AS ymax
FROM n, range(0, nx) AS a(ix), range(0, ny) AS b(iy)
"""


def _fine_counts(points: str, size: int, cover: int) -> str:
    s, c = float(size), float(cover)
    return f"""
  SELECT p.*, floor((p.x - f.x0) / {s})::BIGINT AS ix, floor((p.y - f.y0) / {s})::BIGINT AS iy
  FROM ({points}) p, f
  WHERE floor((p.x - f.x0) / {c}) >= 0 AND floor((p.x - f.x0) / {c}) < ceil((f.x1 - f.x0) / {c})
    AND floor((p.y - f.y0) / {c}) >= 0 AND floor((p.y - f.y0) / {c}) < ceil((f.y1 - f.y0) / {c})"""


ADAPTIVE_GRID_LEAVES_SQL = f"""
WITH {FRAME_CTE},
fine AS (SELECT year, ix, iy, count(*) AS n FROM ({_fine_counts(VALIDATED_SALES_SQL, 500, 2000)}) GROUP BY ALL),
anc AS (SELECT *, sum(n) OVER (PARTITION BY year, ix >> 1, iy >> 1) AS n1,
               sum(n) OVER (PARTITION BY year, ix >> 2, iy >> 2) AS n2 FROM fine),
lv AS (SELECT *, CASE WHEN n2 < 20 THEN 2 WHEN n1 < 20 THEN 1 ELSE 0 END AS d FROM anc)
SELECT year::INTEGER AS year, (500 * (1 << d))::INTEGER AS cell_size, ix >> d AS ix, iy >> d AS iy,
  sum(n)::BIGINT AS nb_points
FROM lv GROUP BY ALL
"""

CHILD_CELLS_SQL = f"""
WITH {FRAME_CTE},
s AS (SELECT * FROM ({VALIDATED_SALES_SQL}) WHERE year = 2023),
child AS (SELECT ix, iy, count(*) AS nb_points FROM ({_fine_counts('SELECT * FROM s', 1000, 1000)}) GROUP BY ALL),
parent AS (SELECT ix, iy FROM ({_fine_counts('SELECT * FROM s', 2000, 2000)}) GROUP BY ALL HAVING count(*) >= 20)
SELECT c.ix, c.iy, c.ix >> 1 AS parent_ix, c.iy >> 1 AS parent_iy, c.nb_points
FROM child c JOIN parent p ON p.ix = c.ix >> 1 AND p.iy = c.iy >> 1
"""

CROSS_YEAR_GRID_SQL = f"""
WITH {FRAME_CTE}, {cells_cte('cells', VALIDATED_SALES_SQL, 2000)},
b AS (SELECT list_transform(quantile_cont(price_m2, {SIXTHS}), lambda q: round_even(q, -2)) AS br
      FROM cells WHERE year = 2023)
SELECT year::INTEGER AS year, ix, iy, nb_offers, price_m2,
  (len(list_filter(br, lambda q: q <= price_m2)) + 1)::INTEGER AS class_id
FROM cells, b
"""

CLASS_TRANSITION_SQL = f"""
WITH c AS ({CROSS_YEAR_GRID_SQL})
SELECT a.class_id AS class_2015, b.class_id AS class_2023, count(*) AS n_cells
FROM c a JOIN c b ON a.ix = b.ix AND a.iy = b.iy AND a.year = 2015 AND b.year = 2023
GROUP BY ALL
"""

GRID_PRICE_CHANGE_SQL = f"""
WITH {FRAME_CTE}, {cells_cte('cells', VALIDATED_SALES_SQL, 2000)}
SELECT a.ix, a.iy, a.nb_offers AS n_2015, b.nb_offers AS n_2023, a.price_m2 AS price_m2_2015,
  b.price_m2 AS price_m2_2023, b.price_m2 / a.price_m2 AS ratio
FROM cells a JOIN cells b ON a.ix = b.ix AND a.iy = b.iy AND a.year = 2015 AND b.year = 2023
"""

CLASS_HISTOGRAM_SQL = f"""
SELECT year, cell_size, metric, class_id, count(*) AS n_cells FROM ({REGULAR_GRID_MAPS_SQL}) GROUP BY ALL
"""

MUNICIPALITY_PRICE_CHANGE_SQL = f"""
WITH m AS ({MUNICIPALITY_MAPS_SQL})
SELECT a.zone_id, a.name, a.nb_offers AS n_2015, b.nb_offers AS n_2023, a.price_m2 AS price_m2_2015,
  b.price_m2 AS price_m2_2023, b.price_m2 / a.price_m2 AS ratio
FROM m a JOIN m b ON a.zone_id = b.zone_id AND a.year = 2015 AND b.year = 2023
"""


CLEAN_VALIDATE_NEIGHBORHOODS_SQL = f"""
WITH {layer_ctes('COL')},
c AS ({cleaned_sql('V', config.SALE_PRICE_FLOOR)}),
par AS (SELECT CAST(col_id AS VARCHAR) AS zone_id, upper(translate(upper(mun_name), {ACCENTS})) AS parent
        FROM neighborhoods),
pe AS (SELECT c.source, c.row_seq, c.x AS px, c.y AS py, e.*
       FROM c JOIN zb ON c.colonia = zb.name JOIN par ON par.zone_id = zb.zone_id AND par.parent = c.municipio
       JOIN ze e ON e.zone_id = zb.zone_id),
near_part AS (
  SELECT source, row_seq, zone_id, p_i,
    sum(CASE WHEN ((y1 > py) <> (y2 > py)) AND px < (x2 - x1) * (py - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) % 2 = 1 AS inside,
    min(sqrt(pow(px - (x1 + t * (x2 - x1)), 2) + pow(py - (y1 + t * (y2 - y1)), 2))) AS dist
  FROM (SELECT *, greatest(0.0, least(1.0, ((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1))
                  / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) AS t FROM pe)
  GROUP BY ALL),
ok AS (SELECT source, row_seq FROM near_part GROUP BY source, row_seq
       HAVING bool_or(inside) OR min(dist) <= {_d(config.TOLERANCE_M)}),
kept AS (SELECT c.* FROM c JOIN ok USING (source, row_seq)),
{hits_cte('SELECT * FROM kept')}
SELECT k.source, k.row_seq, k.year, k.municipio, k.colonia, k.price, k.surface_grnd, k.x, k.y,
  coalesce(list(zb.name ORDER BY zb.name) FILTER (WHERE zb.name IS NOT NULL), []) AS col_reel
FROM kept k LEFT JOIN hits h USING (source, row_seq) LEFT JOIN zb USING (zone_id)
GROUP BY k.source, k.row_seq, k.year, k.municipio, k.colonia, k.price, k.surface_grnd, k.x, k.y
"""

NEIGHBORHOOD_MISMATCH_SQL = f"""
WITH {layer_ctes('COL')}, {hits_cte(VALIDATED_SALES_SQL)},
s AS ({VALIDATED_SALES_SQL}),
m AS (SELECT s.source, s.row_seq, bool_or(coalesce(upper(translate(upper(zb.name), {ACCENTS})) = s.colonia, false)) AS hit
      FROM s LEFT JOIN hits h USING (source, row_seq) LEFT JOIN zb USING (zone_id) GROUP BY s.source, s.row_seq)
SELECT year, mun_reel, count(*) AS n, count(*) FILTER (WHERE colonia IS NULL) AS n_no_colonia,
  count(*) FILTER (WHERE hit) AS n_match,
  CASE WHEN count(*) - count(*) FILTER (WHERE colonia IS NULL) > 0
       THEN count(*) FILTER (WHERE hit) / (count(*) - count(*) FILTER (WHERE colonia IS NULL)) END AS share_match
FROM s JOIN m USING (source, row_seq) GROUP BY year, mun_reel
"""

TRANSECT_SQL = f"""
WITH {layer_ctes('MUN')},
mid AS (SELECT (min(xmin) + max(xmax)) / 2.0 AS mx FROM zb),
strip AS (SELECT name FROM zb, mid WHERE xmin <= mx AND xmax >= mx)
SELECT source, row_seq, municipio, price, surface_grnd, x, y FROM ({VALIDATED_SALES_SQL})
WHERE municipio IN (SELECT name FROM strip)
"""

CLASS_LEGEND_SQL = f"""
WITH d AS (SELECT DISTINCT class_id, class_label FROM ({HOUSE_PRICE_M2_GRID_SQL}))
SELECT class_id, class_label, dense_rank() OVER (ORDER BY class_id)::INTEGER AS legend_order,
  (SELECT count(DISTINCT class_id) FROM d)::INTEGER AS n_classes, class_id = 0 AS masked
FROM d
"""

GRADIENT_STOPS_SQL = f"""
WITH v AS (SELECT DISTINCT price_m2 FROM ({HOUSE_PRICE_M2_GRID_SQL}) WHERE price_m2 IS NOT NULL),
m AS (SELECT row_number() OVER (ORDER BY price_m2) AS k, (price_m2 + lead(price_m2) OVER (ORDER BY price_m2)) / 2.0 AS midpoint
      FROM v),
mm AS (SELECT * FROM m WHERE midpoint IS NOT NULL)
SELECT k::INTEGER AS k, midpoint,
  CASE WHEN (SELECT count(*) FROM mm) > 1
       THEN (midpoint - (SELECT min(midpoint) FROM mm)) / ((SELECT max(midpoint) FROM mm) - (SELECT min(midpoint) FROM mm)) END
    AS stop
FROM mm
"""

ADAPTIVE_CELLS_CTE = f"""
fine AS (
  SELECT year, ix, iy, count(*) AS n, sum(price) AS sp, sum(surface_grnd) AS ss,
    count(*) FILTER (WHERE type = '{config.TYPE_LAND}') AS nt, count(*) FILTER (WHERE type = '{config.TYPE_FLAT}') AS nd,
    count(*) FILTER (WHERE type = '{config.TYPE_HOUSE}') AS nc
  FROM ({_fine_counts(VALIDATED_SALES_SQL, 500, 2000)}) GROUP BY ALL),
anc AS (SELECT *, sum(n) OVER (PARTITION BY year, ix >> 1, iy >> 1) AS n1,
               sum(n) OVER (PARTITION BY year, ix >> 2, iy >> 2) AS n2 FROM fine),
lv AS (SELECT *, CASE WHEN n2 < 20 THEN 2 WHEN n1 < 20 THEN 1 ELSE 0 END AS d FROM anc),
leaf AS (SELECT year, 500 * (1 << d) AS cell_size, ix >> d AS ix, iy >> d AS iy, sum(n) AS nb_offers,
           sum(sp) AS sp, sum(ss) AS ss, sum(nt) AS nt, sum(nd) AS nd, sum(nc) AS nc FROM lv GROUP BY ALL),
cells AS (SELECT year, cell_size, ix, iy, nb_offers, sp / nb_offers AS avg_price, ss / nb_offers AS avg_surf,
            (sp / nb_offers) / (ss / nb_offers) AS price_m2, nb_offers * 1e6 / (cell_size::DOUBLE * cell_size::DOUBLE) AS offers_km2,
            nt / nb_offers AS part_ter, nd / nb_offers AS part_dep, nc / nb_offers AS part_cas FROM leaf)"""

ADAPTIVE_GRID_MAPS_SQL = f"""
WITH {FRAME_CTE}, {ADAPTIVE_CELLS_CTE},
long AS ({LONG}),
b AS (SELECT year, metric, quantile_cont(value, {SIXTHS}) AS br FROM long GROUP BY ALL)
SELECT year::INTEGER AS year, cell_size::INTEGER AS cell_size, ix, iy, nb_offers, metric, value,
  (len(list_filter(list_transform(br, lambda q: round_even(q, {ROUND_DIGITS})), lambda q: q <= value)) + 1)::INTEGER AS class_id
FROM long JOIN b USING (year, metric)
"""

TOP_DENSE_CELLS_SQL = f"""
WITH {FRAME_CTE}, {ADAPTIVE_CELLS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY offers_km2 DESC, cell_size, ix, iy) AS rank FROM cells)
SELECT year::INTEGER AS year, rank::INTEGER AS rank, cell_size::INTEGER AS cell_size, ix, iy, offers_km2, nb_offers
FROM r WHERE rank <= 10
"""


def _prepared_layer(layer: str) -> str:
    table, key, name = LAYERS[layer]
    parent = f"upper(translate(upper(mun_name), {ACCENTS}))" if layer == "COL" else "NULL::VARCHAR"
    vx, vy = _project("v.x", "v.y")
    poly = ("list_transform(polygons, lambda part: list_transform(part, lambda ring: list_transform(ring, "
            f"lambda v: {{'x': {vx}, 'y': {vy}}})))")
    return f"""
SELECT '{layer}' AS layer, zone_id, name, parent_name, za.area_m2, zb.xmin, zb.ymin, zb.xmax, zb.ymax, polygons
FROM (SELECT {key} AS zone_id, {parent} AS parent_name, {poly} AS polygons FROM {table}) t
JOIN (WITH {layer_ctes(layer)} SELECT zb.*, za.area_m2 FROM zb JOIN za USING (zone_id)) zb USING (zone_id)
JOIN (WITH {layer_ctes(layer)} SELECT * FROM za) za USING (zone_id)"""


PREPARE_ZONE_LAYERS_SQL = " UNION ALL ".join(_prepared_layer(layer) for layer in ("MUN", "COL", "TRACT"))


TRACT_PRICE_CHANGE_SQL = f"""
WITH m AS ({TRACT_MAPS_SQL})
SELECT a.zone_id, a.nb_offers AS n_2015, b.nb_offers AS n_2023, a.price_m2 AS price_m2_2015,
  b.price_m2 AS price_m2_2023, b.price_m2 / a.price_m2 AS ratio
FROM m a JOIN m b ON a.zone_id = b.zone_id AND a.year = 2015 AND b.year = 2023
"""

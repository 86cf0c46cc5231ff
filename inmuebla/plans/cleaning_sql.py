"""The harmonisation and cleaning jobs restated as DuckDB SQL over the stored tables.

Tests run these over the same Parquet tables (registered as views under their names) and
compare the results with the Spark jobs of :mod:`inmuebla.plans.cleaning`. They are written
independently: row-number windows instead of aggregates for deduplication, and unnested
edge tables instead of array functions for the geometry.
"""

from __future__ import annotations

from inmuebla import config
from inmuebla.functions.geo import LCC


def _d(v: float) -> str:
    return f"'{v!r}'::DOUBLE"


ACCENTS = f"'{config.ACCENTED}', '{config.PLAIN}'"

HARMONIZED_SITES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (row_seq) * FROM raw_listings ORDER BY row_seq),
r AS (
  SELECT *,
    coalesce(ends_with(nb_room, 'baño') OR ends_with(nb_room, 'baños'), false) AS is_bath,
    coalesce(ends_with(nb_room, 'privado') OR ends_with(nb_room, 'privados'), false) AS is_priv
  FROM d),
rooms AS (
  SELECT *,
    CASE WHEN source <> 'A' THEN nb_room
         WHEN is_bath OR is_priv THEN NULL
         WHEN contains(nb_room, '-') THEN NULL ELSE nb_room END AS room_txt,
    CASE WHEN source <> 'A' THEN nb_bathroom
         WHEN is_bath THEN (CASE WHEN contains(nb_room, '-') THEN NULL ELSE nb_room END)
         WHEN contains(nb_bathroom, '-') THEN NULL ELSE nb_bathroom END AS bath_txt
  FROM r)
SELECT source, row_seq, fetched_at, id_offer, adress,
  CASE WHEN source = 'C' AND ends_with(type, 'DEPARTAMENTO') THEN '{config.TYPE_FLAT}'
       WHEN source = 'C' AND ends_with(type, 'CASA') THEN '{config.TYPE_HOUSE}'
       WHEN source = 'C' AND ends_with(type, 'TERRENO') THEN '{config.TYPE_LAND}'
       ELSE type END AS type,
  price, currency,
  CASE WHEN source = 'C' THEN surface_good ELSE surface_grnd END AS surface_grnd,
  surface_good,
  TRY_CAST(NULLIF(regexp_replace(room_txt, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS nb_room,
  TRY_CAST(NULLIF(regexp_replace(bath_txt, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS nb_bathroom,
  lat, lng, colonia, translate(municipio, {ACCENTS}) AS municipio, estado,
  CASE WHEN source = 'C' AND desc_good = '' THEN NULL ELSE desc_good END AS desc_good,
  url,
  CASE WHEN source = 'A' THEN (CASE WHEN ends_with(type, 'Venta') THEN 'Venta' WHEN ends_with(type, 'Renta') THEN 'Renta' END)
       WHEN source = 'B' THEN 'Venta'
       WHEN source = 'C' THEN (CASE WHEN ends_with(mode, 'VENTA') THEN 'Venta' WHEN ends_with(mode, 'RENTA') THEN 'Renta' ELSE mode END)
       ELSE mode END AS mode
FROM rooms
"""


def _comma(c: str) -> str:
    return f"TRY_CAST(NULLIF(trim(replace({c}, ',', '.')), '') AS DOUBLE)"


HARMONIZED_LEGACY_SQL = f"""
WITH n AS (SELECT *, row_number() OVER () AS pos FROM legacy_listings)
SELECT 'legacy' AS source, pos::BIGINT AS row_seq, NULL::TIMESTAMPTZ AS fetched_at, alfaclave AS id_offer,
  calle AS adress,
  CASE WHEN starts_with(tipoinmueb, 'Casa') THEN '{config.TYPE_HOUSE}'
       WHEN starts_with(tipoinmueb, 'Departamento') THEN '{config.TYPE_FLAT}' END AS type,
  {_comma('preciov')} AS price,
  CASE WHEN monedav = 'P' THEN '$' WHEN monedav IS NOT NULL THEN 'U$S' END AS currency,
  NULLIF({_comma('m2cons')}, 0) AS surface_grnd, NULLIF({_comma('m2terr')}, 0) AS surface_good,
  {_comma('recamaras')} AS nb_room, {_comma('banos')} AS nb_bathroom,
  {_comma('lat')} AS lat, {_comma('lng')} AS lng, colonia, translate(municipio, {ACCENTS}) AS municipio, estado,
  alfaclave AS desc_good, NULL::VARCHAR AS url, 'Venta' AS mode
FROM n
"""


def _project(lng: str, lat: str) -> tuple[str, str]:
    """SQL for the Lambert conformal conic of EPSG:6372 (same constants as the Spark code)."""
    e, n, af, rho0, lon0 = (_d(LCC[k]) for k in ("e", "n", "aF", "rho0", "lon0"))
    phi = f"radians({lat})"
    es = f"(sin({phi}) * {e})"
    t = f"(tan({_d(3.141592653589793 / 4.0)} - {phi} / 2.0) / pow((1.0 - {es}) / (1.0 + {es}), {e} / 2.0))"
    rho = f"(pow({t}, {n}) * {af})"
    theta = f"((radians({lng}) - {lon0}) * {n})"
    return (f"(sin({theta}) * {rho} + {_d(LCC['fe'])})", f"({rho0} - cos({theta}) * {rho} + {_d(LCC['fn'])})")


_VX, _VY = _project("v.x", "v.y")
_PX, _PY = _project("lng", "lat")


def zone_edges_sql(table: str, name_expr: str, key_expr: str) -> str:
    """Edges (name, key, part, x1, y1, x2, y2) of a boundary layer, projected, zero-length removed."""
    return f"""
      SELECT name, zkey, p_i, x1, y1, x2, y2 FROM (
        SELECT {name_expr} AS name, {key_expr} AS zkey, p_i, r_i, v_i, {_VX} AS x1, {_VY} AS y1,
          lead({_VX}) OVER (PARTITION BY {key_expr}, p_i, r_i ORDER BY v_i) AS x2,
          lead({_VY}) OVER (PARTITION BY {key_expr}, p_i, r_i ORDER BY v_i) AS y2
        FROM {table}, unnest(polygons) WITH ORDINALITY AS pp(part, p_i),
             unnest(part) WITH ORDINALITY AS rr(ring, r_i), unnest(ring) WITH ORDINALITY AS vv(v, v_i))
      WHERE x2 IS NOT NULL AND (x1 <> x2 OR y1 <> y2)"""


MUN_EDGES = zone_edges_sql("municipalities", f"upper(translate(upper(nomgeo), {ACCENTS}))", "cvegeo")


def cleaned_sql(mode: str, floor: float) -> str:
    """Steps 1 to 10 of the cleaning over both harmonised tables, with x, y and year."""
    return f"""
WITH h AS (SELECT * FROM ({HARMONIZED_SITES_SQL}) UNION ALL BY NAME SELECT * FROM ({HARMONIZED_LEGACY_SQL})),
s3 AS (SELECT * FROM h WHERE coalesce(contains(mode, '{mode}'), false)
         AND coalesce(least(surface_grnd, surface_good) > 1, false)
         AND (lat IS NOT NULL OR lng IS NOT NULL) AND price IS NOT NULL AND surface_grnd IS NOT NULL),
s4 AS (SELECT * REPLACE (CASE WHEN coalesce(contains(currency, 'USD'), false) THEN p1 * {_d(config.USD_RATE)} ELSE p1 END AS price)
       FROM (SELECT *, CASE WHEN coalesce(contains(currency, 'U$S'), false) THEN price * {_d(config.USD_RATE)} ELSE price END AS p1 FROM s3)),
s5 AS (SELECT * EXCLUDE (p1) FROM s4 WHERE price >= {_d(floor)}),
s6 AS (SELECT * FROM s5 QUALIFY row_number() OVER (PARTITION BY source, id_offer ORDER BY row_seq) = 1),
s7 AS (SELECT * FROM s6 QUALIFY row_number() OVER (PARTITION BY source, desc_good, municipio, surface_grnd, colonia ORDER BY row_seq) = 1),
s8 AS (SELECT * FROM s7 WHERE lat > 18.9 AND lat < 20.1 AND lng > -99.6 AND lng < -98.4),
s9 AS (SELECT * REPLACE (upper(municipio) AS municipio,
         translate(CASE WHEN contains(upper(colonia), 'AMPLIACIÓN') THEN 'AMPL ' || substr(upper(colonia), 12) ELSE upper(colonia) END, {ACCENTS}) AS colonia)
       FROM s8)
SELECT *, {_PX} AS x, {_PY} AS y, CASE WHEN source = 'legacy' THEN 2015 ELSE 2023 END::INTEGER AS year
FROM s9 WHERE municipio IS NOT NULL AND surface_grnd < 1e8
"""


def validated_sql(mode: str, floor: float, tolerance: float = config.TOLERANCE_M) -> str:
    """Steps 1 to 11: cleaned offers within ``tolerance`` metres of their declared municipality."""
    return f"""
WITH c AS ({cleaned_sql(mode, floor)}),
e AS ({MUN_EDGES}),
pe AS (SELECT c.source, c.row_seq, c.x AS px, c.y AS py, e.* FROM c JOIN e ON c.municipio = e.name),
per_part AS (
  SELECT source, row_seq, zkey, p_i,
    sum(CASE WHEN ((y1 > py) <> (y2 > py)) AND px < (x2 - x1) * (py - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) % 2 = 1 AS inside,
    min(sqrt(pow(px - (x1 + tt * (x2 - x1)), 2) + pow(py - (y1 + tt * (y2 - y1)), 2))) AS dist
  FROM (SELECT *, greatest(0.0, least(1.0, ((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1)) / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) AS tt FROM pe)
  GROUP BY ALL),
ok AS (SELECT source, row_seq FROM per_part GROUP BY source, row_seq
       HAVING bool_or(inside) OR min(dist) <= {_d(tolerance)})
SELECT c.*, c.municipio AS mun_reel FROM c JOIN ok USING (source, row_seq)
"""


SALE_COLUMNS = ("source, row_seq, year, id_offer, type, price, surface_grnd, surface_good, nb_room, nb_bathroom, "
                "lat, lng, x, y, colonia, municipio, mun_reel")

VALIDATED_SALES_SQL = f"SELECT {SALE_COLUMNS} FROM ({validated_sql('V', config.SALE_PRICE_FLOOR)})"

VALIDATED_RENTALS_SQL = (f"SELECT source, row_seq, year, type, price, surface_grnd, x, y, municipio, mun_reel "
                         f"FROM ({validated_sql('R', config.RENT_PRICE_FLOOR)})")

TYPE_MIX_SQL = f"""
SELECT year, mun_reel, count(*) AS n,
  count(*) FILTER (WHERE type = '{config.TYPE_LAND}') / count(*) AS part_ter,
  count(*) FILTER (WHERE type = '{config.TYPE_FLAT}') / count(*) AS part_dep,
  count(*) FILTER (WHERE type = '{config.TYPE_HOUSE}') / count(*) AS part_cas
FROM ({VALIDATED_SALES_SQL}) GROUP BY year, mun_reel
"""

SOURCE_COVERAGE_SQL = f"""
SELECT year, mun_reel, source, n, n / sum(n) OVER (PARTITION BY year, mun_reel) AS share
FROM (SELECT year, mun_reel, source, count(*) AS n FROM ({VALIDATED_SALES_SQL}) GROUP BY ALL)
"""

SUMMARY_SQL = f"""
SELECT year, source, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd, var_samp(v) AS var, max(v) AS max,
  min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
  quantile_cont(v, 0.1) AS d1, quantile_cont(v, 0.9) AS d9,
  quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr, quantile_cont(v, 0.9) - quantile_cont(v, 0.1) AS idr
FROM (SELECT *, price / surface_grnd AS v FROM ({VALIDATED_SALES_SQL})) GROUP BY year, source
"""

POINT_LAYER_SQL = f"SELECT source, row_seq, year, type, lng, lat, x, y FROM ({VALIDATED_SALES_SQL})"


def steps_sql(mode: str = "V", floor: float = config.SALE_PRICE_FLOOR, tolerance: float = config.TOLERANCE_M) -> str:
    """Every harmonised row with ``step``, the first cleaning step that removes it, and ``reason``."""
    return f"""
WITH h AS (SELECT * FROM ({HARMONIZED_SITES_SQL}) UNION ALL BY NAME SELECT * FROM ({HARMONIZED_LEGACY_SQL})),
a AS (SELECT *,
  CASE WHEN NOT coalesce(contains(mode, '{mode}'), false) THEN 1
       WHEN NOT coalesce(least(surface_grnd, surface_good) > 1, false) THEN 2
       WHEN NOT ((lat IS NOT NULL OR lng IS NOT NULL) AND price IS NOT NULL AND surface_grnd IS NOT NULL) THEN 3 END AS s
  FROM h),
b AS (SELECT * REPLACE (CASE WHEN s IS NULL THEN
         (CASE WHEN coalesce(contains(currency, 'USD'), false) THEN p1 * {_d(config.USD_RATE)} ELSE p1 END)
         ELSE price END AS price)
      FROM (SELECT *, CASE WHEN coalesce(contains(currency, 'U$S'), false) THEN price * {_d(config.USD_RATE)} ELSE price END AS p1 FROM a)),
c AS (SELECT * EXCLUDE (p1) REPLACE (coalesce(s, CASE WHEN NOT (price >= {_d(floor)}) THEN 5 END) AS s) FROM b),
d6 AS (SELECT source, row_seq, row_number() OVER (PARTITION BY source, id_offer ORDER BY row_seq) = 1 AS k6
       FROM c WHERE s IS NULL),
d7 AS (SELECT source, row_seq, row_number() OVER (PARTITION BY source, desc_good, municipio, surface_grnd, colonia
                                                  ORDER BY row_seq) = 1 AS k7
       FROM c JOIN d6 USING (source, row_seq) WHERE k6),
e AS (SELECT c.* REPLACE (coalesce(s, CASE WHEN NOT k6 THEN 6 WHEN NOT k7 THEN 7
                                      WHEN NOT coalesce(lat > 18.9 AND lat < 20.1 AND lng > -99.6 AND lng < -98.4, false)
                                      THEN 8 END) AS s)
      FROM c LEFT JOIN d6 USING (source, row_seq) LEFT JOIN d7 USING (source, row_seq)),
f AS (SELECT * REPLACE (coalesce(s, CASE WHEN municipio IS NULL THEN 9 WHEN NOT (surface_grnd < 1e8) THEN 10 END) AS s)
      FROM e),
v AS (SELECT source, row_seq FROM ({validated_sql(mode, floor, tolerance)})),
known AS (SELECT DISTINCT upper(translate(upper(nomgeo), {ACCENTS})) AS name FROM municipalities)
SELECT source, row_seq,
  coalesce(s, CASE WHEN v.row_seq IS NULL THEN 11 END)::INTEGER AS step,
  CASE WHEN s IS NULL AND v.row_seq IS NULL THEN
    (CASE WHEN upper(municipio) IN (SELECT name FROM known) THEN 'too_far' ELSE 'unknown_municipality' END) END
    AS reason
FROM f LEFT JOIN v USING (source, row_seq)
"""


STEPS_SQL = steps_sql()

REJECTED_OFFERS_SQL = f"SELECT source, row_seq, step, reason FROM ({STEPS_SQL}) WHERE step IS NOT NULL"

ATTRITION_SQL = f"""
SELECT source, n_mode, n_clean, n_mode - n_clean AS removed,
  CASE WHEN n_mode > 0 THEN (n_mode - n_clean) * 100.0 / n_mode END AS pct_removed, n_final,
  CASE WHEN n_mode > 0 THEN (n_mode - n_final) * 100.0 / n_mode END AS pct_removed_total
FROM (SELECT source, count(*) FILTER (WHERE coalesce(step, 99) > 1) AS n_mode,
        count(*) FILTER (WHERE coalesce(step, 99) > 10) AS n_clean, count(*) FILTER (WHERE step IS NULL) AS n_final
      FROM ({STEPS_SQL}) GROUP BY source)
"""

VALIDATION_REPORT_SQL = f"""
SELECT source, n_input, well_located, too_far, unmatched,
  CASE WHEN n_input > 0 THEN (too_far + unmatched) * 100.0 / n_input END AS pct_rejected
FROM (SELECT source, count(*) AS n_input, count(*) FILTER (WHERE step IS NULL) AS well_located,
        count(*) FILTER (WHERE reason = 'too_far') AS too_far,
        count(*) FILTER (WHERE reason = 'unknown_municipality') AS unmatched
      FROM ({STEPS_SQL}) WHERE coalesce(step, 99) > 10 GROUP BY source)
"""

"""Reports over raw listings and boundary layers restated as DuckDB SQL, for the tests."""

from __future__ import annotations

from inmuebla import config
from inmuebla.plans.cleaning_sql import (ACCENTS, HARMONIZED_SITES_SQL, VALIDATED_RENTALS_SQL, VALIDATED_SALES_SQL,
                                         cleaned_sql)

NAMES_BY_MUNICIPALITY_SQL = """
SELECT mun_name, list_sort(list(sett_name)) AS names, count(*)::INTEGER AS n_names,
  count(DISTINCT sett_name)::INTEGER AS n_distinct
FROM neighborhoods GROUP BY mun_name
"""

RELISTED_OFFERS_SQL = f"""
SELECT source, id_offer, count(*) AS n_rows, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
  min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) AS n_prices,
  count(DISTINCT price) > 1 AS price_changed
FROM ({HARMONIZED_SITES_SQL}) WHERE id_offer IS NOT NULL
GROUP BY source, id_offer HAVING count(*) >= 2
"""

CROSS_SOURCE_DUPLICATES_SQL = f"""
SELECT desc_good, municipio, surface_grnd, list_sort(list(DISTINCT source)) AS sources, count(*) AS n_rows
FROM ({HARMONIZED_SITES_SQL})
WHERE desc_good IS NOT NULL AND municipio IS NOT NULL AND surface_grnd IS NOT NULL
GROUP BY desc_good, municipio, surface_grnd HAVING count(DISTINCT source) >= 2
"""


PRICE_M2_BY_MUNICIPALITY_TYPE_SQL = f"""
SELECT year, mun_reel, type, count(*) AS n, avg(price) AS avg_price, avg(surface_grnd) AS avg_surf,
  avg(price) / avg(surface_grnd) AS price_m2, quantile_cont(price / surface_grnd, 0.5) AS median_offer_m2
FROM ({VALIDATED_SALES_SQL}) GROUP BY year, mun_reel, type
"""

GROSS_RENTAL_YIELD_SQL = f"""
WITH r AS (SELECT mun_reel, count(*) AS n_rent, quantile_cont(price / surface_grnd, 0.5) AS rent_m2
           FROM ({VALIDATED_RENTALS_SQL}) WHERE year = 2023 GROUP BY mun_reel),
s AS (SELECT mun_reel, count(*) AS n_sale, quantile_cont(price / surface_grnd, 0.5) AS sale_m2
      FROM ({VALIDATED_SALES_SQL}) WHERE year = 2023 GROUP BY mun_reel)
SELECT mun_reel, n_rent, n_sale, rent_m2, sale_m2, rent_m2 * 12.0 / sale_m2 AS gross_yield FROM r JOIN s USING (mun_reel)
"""

PRICE_OUTLIERS_SQL = f"""
WITH v AS (SELECT *, price / surface_grnd AS v FROM ({VALIDATED_SALES_SQL})),
g AS (SELECT year, mun_reel, quantile_cont(v, 0.1) AS d1, quantile_cont(v, 0.9) AS d9 FROM v
      GROUP BY year, mun_reel HAVING count(*) >= 10)
SELECT source, row_seq, year, mun_reel, v, d1, d9, CASE WHEN v < d1 THEN 'low' ELSE 'high' END AS side
FROM v JOIN g USING (year, mun_reel) WHERE v < d1 OR v > d9
"""

NUMBER_ROWS_SQL = f"""
SELECT source, row_seq, row_number() OVER (ORDER BY source, row_seq) AS row_id FROM ({VALIDATED_SALES_SQL})
"""


def _profile_column(c: str) -> str:
    strings = {"id_offer", "adress", "type", "currency", "nb_room", "nb_bathroom", "colonia", "municipio", "estado",
               "desc_good", "url", "mode"}
    blank = f"count(*) FILTER (WHERE trim({c}) = '')" if c in strings else "0"
    if c == "price":
        sentinel = "count(*) FILTER (WHERE price < 100)"
    elif c in ("surface_grnd", "surface_good"):
        sentinel = f"count(*) FILTER (WHERE {c} = 0 OR {c} = 1 OR {c} >= 1e8)"
    elif c in ("lat", "lng"):
        sentinel = f"count(*) FILTER (WHERE {c} = 0)"
    else:
        sentinel = "0"
    unreadable = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '[0-9]'))"
                  if c in ("nb_room", "nb_bathroom") else "0")
    return (f"SELECT source, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"({blank})::BIGINT AS n_blank, ({sentinel})::BIGINT AS n_sentinel, ({unreadable})::BIGINT AS n_unreadable "
            f"FROM d GROUP BY source")


_PROFILED = ["fetched_at", "id_offer", "adress", "type", "price", "currency", "surface_grnd", "surface_good",
             "nb_room", "nb_bathroom", "lat", "lng", "colonia", "municipio", "estado", "desc_good", "url", "mode"]

LISTING_QUALITY_PROFILE_SQL = ("WITH d AS (SELECT DISTINCT ON (row_seq) * FROM raw_listings ORDER BY row_seq) "
                               + " UNION ALL ".join(_profile_column(c) for c in _PROFILED))


MONTHLY_PRICE_M2_SQL = f"""
WITH c AS ({cleaned_sql('V', config.SALE_PRICE_FLOOR)}),
v AS (SELECT s.*, c.fetched_at FROM ({VALIDATED_SALES_SQL}) s JOIN c USING (source, row_seq) WHERE s.year = 2023)
SELECT mun_reel, CAST(date_trunc('month', fetched_at) AS DATE) AS month, count(*) AS n,
  avg(price) / avg(surface_grnd) AS price_m2, quantile_cont(price / surface_grnd, 0.5) AS median_offer_m2
FROM v GROUP BY ALL
"""

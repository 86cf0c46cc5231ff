"""URL and coverage jobs over the gazetteer and stored pages restated as DuckDB SQL, for the tests."""

from __future__ import annotations

from inmuebla import config

_TYPES = config.WANTED_TYPES

SEARCH_URLS_A_SQL = f"""
SELECT DISTINCT ON (url) url, type, estado, municipio FROM (
  SELECT '{config.LAYOUT_A_BASE}venta/' || estado || '/' || municipio || '/' AS url, NULL::VARCHAR AS type,
         estado, municipio FROM gazetteer
  UNION ALL
  SELECT '{config.LAYOUT_A_BASE}' || t || '/venta/' || estado || '/' || municipio || '/', t, estado, municipio
  FROM gazetteer, (SELECT unnest({_TYPES!r}) AS t))
"""

SEARCH_URLS_B_SQL = f"""
SELECT DISTINCT ON (url) url, estado, municipio FROM (
  SELECT '{config.LAYOUT_B_BASE}{"-o-".join(_TYPES)}-en-venta-en-' || municipio || '.html' AS url, estado, municipio
  FROM gazetteer)
"""

UNCOVERED_PLACES_SQL = """
WITH covered AS (
  SELECT DISTINCT NULLIF(split_part(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*(/[^?#]*)?', 1), '/', 5), '')
         AS municipio
  FROM listing_pages WHERE source = 'A' AND kind = 'results')
SELECT row_seq, municipio, estado FROM gazetteer
WHERE municipio NOT IN (SELECT municipio FROM covered WHERE municipio IS NOT NULL)
"""

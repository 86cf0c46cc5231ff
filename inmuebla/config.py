"""Region-specific settings of the Mexico City listing analytics.

Every operator takes these as default arguments, so another city or another
year's rules only need a different set of values.
"""

from __future__ import annotations

# Exchange rate applied to dollar prices (pesos per dollar).
USD_RATE = 19.1425

# Sale prices below this are treated as rents or typos; rentals use the low floor.
SALE_PRICE_FLOOR = 100_000.0
RENT_PRICE_FLOOR = 100.0

# Surfaces of at most this many m² are placeholders, not real areas.
MIN_SURFACE = 1.0
# Surfaces of at least this many m² are sentinels.
MAX_SURFACE = 1e8

# Study box (exclusive bounds) in WGS 84 degrees.
BBOX_LAT = (18.9, 20.1)
BBOX_LNG = (-99.6, -98.4)

# Distance in metres within which a point counts as lying in its declared zone.
TOLERANCE_M = 500.0
# Distance in metres under which a point counts as touching a boundary.
TOUCH_EPS_M = 1e-6

# Grid sizes in metres and the adaptive split rule.
GRID_SIZE = 2000
GRID_SIZE_MIN = 500
SPLIT_AT = 20

# Number of quantile classes on maps, and the label of cells with too few offers.
NB_CLASSES = 6
MASKED_LABEL = "0. Pas assez de valeurs"

# Minimum offers per zone for the zone maps.
MUN_NB_MIN = 50
TRACT_NB_MIN = 5
COL_NB_MIN = 5

# Property types counted by the type shares (exact labels).
TYPE_LAND = "Terreno en Venta"
TYPE_FLAT = "Departamento en Venta"
TYPE_HOUSE = "Casa en Venta"

# Accented letters folded to plain ASCII letters, case kept.
ACCENTED = "áéíóúñüÁÉÍÓÚÑÜ"
PLAIN = "aeiounuAEIOUNU"

# A study strip of seven municipalities for transect_listings (accents folded).
TRANSECT = [
    "Cuauhtemoc",
    "Gustavo A Madero",
    "Ecatepec de Morelos",
    "Tecamac",
    "Temascalapa",
    "Benito Juarez",
    "Zumpango",
]

# Whole-name aliases of the 2015 extract's municipalities.
LEGACY_MUNICIPALITY_ALIASES = {
    "Gustavo A. Madero": "Gustavo A Madero",
    "Ecatepec": "Ecatepec de Morelos",
}

# Optional neighbourhood recodes of Mexico City: a colonia starting with the
# first text is replaced by the second. Off by default; pass them to normalize_place_names.
CDMX_COLONIA_RECODES = [
    ("CENTRO DE LA CIUDAD DE MEXICO", "CENTRO"),
    ("COLONIA DEL VALLE", "DEL VALLE"),
    ("DEL VALLE NORTE", "DEL VALLE"),
    ("HIPODROMO CONDESA", "HIPODROMO DE LA CONDESA"),
    ("JARDINES DE MORELOS", "JARDINES DE MORELOS"),
    ("LINDAVISTA VALLEJO", "UNIDAD LINDAVISTA VALLEJO"),
    ("LINDAVISTA NORTE", "LINDAVISTA"),
    ("VILLA GUSTAVO A. MADERO", "GUSTAVO A MADERO"),
]

# Map projection EPSG:6372 (Mexico ITRF2008 / LCC): Lambert conformal conic on GRS 80.
LCC_6372 = dict(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=17.5,
    lat2=29.5,
    lat0=12.0,
    lon0=-102.0,
    false_easting=2_500_000.0,
    false_northing=0.0,
)

# Search sites: hosts and wanted property types, in request order.
LAYOUT_A_BASE = "https://casa.alfa-listados.example/"
LAYOUT_B_BASE = "https://www.beta-inmuebles.example/"
LAYOUT_C_FORM_URL = "https://www.gamma-casas.example/busca-tu-casa.php"
WANTED_TYPES = ["casas", "departamentos", "terrenos"]

# Layout-C search form: the site's field names and fixed values, in the form's order. The
# mode, state and page size are filled per request.
LAYOUT_C_FORM = [
    ("busca_motivo", None),
    ("busca_estado", None),
    ("busca_municipio_CDMX", "X"),
    ("busca_municipio_EDOMEX", "X"),
    ("busca_municipio_PUEBLA", "X"),
    ("busca_municipio_JALISCO", "X"),
    ("busca_colonia", ""),
    ("busca_tipo_inmueble", "X"),
    ("busca_precio_min", ""),
    ("busca_precio_max", ""),
    ("busca_superficie", ""),
    ("busca_dormitorio", "X"),
    ("busca_banos", "X"),
    ("busca_antiguedad", "X"),
    ("busca_estacionamiento", "X"),
    ("busca_nivel", "X"),
    ("resultados_por_pagina", None),
    ("ordenar_resultados", "PRECIO|DESC"),
    ("pagina_busqueda", "1"),
    ("tipo_busqueda", "busca_tu_casa"),
]
# Page size of the first request, before the result count is known.
LAYOUT_C_FIRST_PAGE_SIZE = 10
# Offers per layout-B results page.
LAYOUT_B_PAGE_SIZE = 20

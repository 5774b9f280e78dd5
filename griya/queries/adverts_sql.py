"""DuckDB reference queries for ``griya.queries.adverts``."""

from griya.queries.inputs_sql import ADVERT_COLUMNS, SPACE, render_per_column, trimmed

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_MEASURES = ("luas_tanah", "luas_bangunan", "latitude", "longitude")
_COUNTS = ("kamar_tidur", "kamar_mandi", "lantai", "carport")


def json_string_at(value: str, path: str = "$") -> str:
    """Build SQL that extracts the JSON string at ``path``, or null for any other type."""
    return f"if(json_type({value}, '{path}') = 'VARCHAR', json_extract_string({value}, '{path}'), NULL)"


def _json_extract_truthy(value: str, path: str) -> str:
    extract_expr = f"json_extract({value}, '{path}')"
    return f"""if({extract_expr}::VARCHAR IN ('null', 'false', '0', '-0', '0.0', '-0.0', '""', '[]', '{{}}'), NULL, {extract_expr})"""


def _coalesce_json_keys(value: str, *keys: str) -> str:
    preferred_exprs = "".join(
        f"{_json_extract_truthy(value, f'$.{key}')}, " for key in keys[:-1]
    )
    return f"coalesce({preferred_exprs}json_extract({value}, '$.{keys[-1]}'))"


def _unwrap_json_value(
    value: str, preferred_key: str = "value", fallback_key: str = "formattedValue"
) -> str:
    inner_expr = f"coalesce({_json_extract_truthy(value, f'$.{preferred_key}')}, {_json_extract_truthy(value, f'$.{fallback_key}')})"
    return f"if(json_type({value}) = 'OBJECT', {inner_expr}, {value})"


def _facility_text(key: str) -> str:
    value_expr, formatted_expr = (
        json_string_at("attributes", f"$.{key}.{field}")
        for field in ("value", "formattedValue")
    )
    return f"""if(json_type(attributes, '$.{key}') = 'OBJECT',
                  concat({value_expr}, ' ', {formatted_expr}), {json_string_at("attributes", f"$.{key}")})"""


_PARSE_MEASURE = rf"""CASE WHEN json_type(plain_@) IN {_NUMBER_TYPES} THEN plain_@::DOUBLE ELSE
    TRY_CAST(regexp_extract(replace({json_string_at("plain_@")}, ',', '.'), '[-+]?[0-9]*\.?[0-9]+') AS DOUBLE) END AS @"""
_PARSE_COUNT = f"""CASE WHEN json_type(raw_@) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_@::VARCHAR AS INTEGER)
    WHEN json_type(plain_@) IN {_NUMBER_TYPES} THEN TRY_CAST(trunc(abs(plain_@::DOUBLE)) AS INTEGER)
    ELSE TRY_CAST(regexp_extract({json_string_at("plain_@")}, '[0-9]+') AS INTEGER) END AS @"""


def flattened_cte(source_table: str) -> str:
    """Build the ``flattened`` CTE, which adds listing columns and a rejection ``reason`` to ``source_table``."""
    amount_pattern = f"(?i)([0-9.,]+){SPACE}*(miliar|milyar|m|juta|jt)?"
    return rf"""
parsed AS MATERIALIZED (
    SELECT *, json_extract(advert, '$.attributes') AS attributes, json_extract(advert, '$.price') AS price,
           {_coalesce_json_keys("advert", "locationPin", "coordinate")} AS pin
    FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS advert FROM {source_table})),
chosen AS MATERIALIZED (
    SELECT *, {_coalesce_json_keys("attributes", "landSize")} AS raw_luas_tanah,
           {_coalesce_json_keys("attributes", "buildingSize")} AS raw_luas_bangunan,
           {_coalesce_json_keys("pin", "latitude", "lat")} AS raw_latitude,
           {_coalesce_json_keys("pin", "longitude", "lon", "lng")} AS raw_longitude,
           {_coalesce_json_keys("attributes", "bedrooms")} AS raw_kamar_tidur,
           {_coalesce_json_keys("attributes", "bathrooms")} AS raw_kamar_mandi,
           {_coalesce_json_keys("attributes", "floors", "tier")} AS raw_lantai,
           {_coalesce_json_keys("attributes", "carports", "garages")} AS raw_carport,
           {_coalesce_json_keys("attributes", "furnishing", "furnished")} AS raw_furnished,
           if(json_type(price) = 'OBJECT', {_json_extract_truthy("price", "$.display")},
              {_json_extract_truthy("price", "$")}) AS shown
    FROM parsed),
unwrapped AS MATERIALIZED (
    SELECT *, {render_per_column(f"{_unwrap_json_value('raw_@')} AS plain_@", (*_MEASURES, *_COUNTS))},
           {_unwrap_json_value("raw_furnished", "formattedValue", "value")} AS plain_furnished,
           CASE WHEN json_type(price, '$.offer') = 'DOUBLE'
                THEN printf('%.0f', trunc(json_extract(price, '$.offer')::DOUBLE))
                ELSE json_extract_string(price, '$.offer') END AS offer,
           regexp_extract(if(json_type(shown) IN {_NUMBER_TYPES}, shown::VARCHAR, {json_string_at("shown")}),
                          '{amount_pattern}', ['run', 'unit']) AS said,
           CASE WHEN said['unit'] = '' THEN regexp_replace(said['run'], '[.,]', '', 'g')
                WHEN contains(said['run'], ',') THEN replace(replace(said['run'], '.', ''), ',', '.')
                WHEN regexp_full_match(said['run'], '[0-9]{{1,3}}(\.[0-9]{{3}})+') THEN replace(said['run'], '.', '')
                ELSE said['run'] END AS amount,
           list_filter(list_transform(json_extract(advert, '$.locations[*]'), lambda l: {json_string_at("l", "$.name")}),
                       lambda name: name <> '') AS places,
           lower(array_to_string(
               [coalesce({json_string_at("advert", "$.title")}, ''), coalesce({json_string_at("advert", "$.shortDescription")}, ''),
                {json_string_at("advert", "$.overview")}]
               || coalesce(list_transform(json_extract(advert, '$.overview[*]'), lambda o: {json_string_at("o")}), [])
               || [{_facility_text("residentialFacilities")}, {_facility_text("roomFacilities")}], ' ')) AS prose
    FROM chosen),
flattened AS (
    SELECT *, {trimmed(f"coalesce({json_string_at('advert', '$.title')}, '')")} AS judul_listing,
           CASE WHEN regexp_full_match(offer, '0*[1-9][0-9]*') THEN TRY_CAST(offer AS BIGINT)
                WHEN regexp_matches(amount, '[0-9]')
                THEN TRY(trunc(amount::DECIMAL(38, 18) * CASE lower(said['unit'])[1]
                    WHEN 'm' THEN 1000000000 WHEN 'j' THEN 1000000 ELSE 1 END)::BIGINT) END AS harga,
           {render_per_column(_PARSE_MEASURE, _MEASURES)}, {render_per_column(_PARSE_COUNT, _COUNTS)},
           {trimmed(f"nullif({json_string_at('plain_furnished')}, '')")} AS furnished,
           regexp_matches(prose, 'keamanan|security|satpam|one gate|cctv|24 jam')::INTEGER AS keamanan,
           regexp_matches(prose, 'taman|garden|halaman|backyard')::INTEGER AS taman,
           CASE WHEN {json_string_at("advert", "$.location.text")} <> '' THEN 'text' WHEN len(places) > 0 THEN 'locations'
                WHEN {json_string_at("advert", "$.address")} <> '' THEN 'address' ELSE 'default' END AS address_origin,
           CASE address_origin
                WHEN 'text' THEN json_extract_string(advert, '$.location.text')
                WHEN 'locations'
                THEN array_to_string(list_filter(places, lambda p, i: list_position(places, p) = i), ', ')
                WHEN 'address' THEN json_extract_string(advert, '$.address') ELSE 'Surabaya' END AS alamat_teks,
           coalesce(nullif({json_string_at("advert", "$.slug")}, ''), nullif({json_string_at("advert", "$.url")}, '')) AS link,
           if(starts_with(link, 'http'), link, 'https://listings.example' || link) AS url_listing,
           'portal' AS sumber_data,
           CASE WHEN link IS NULL THEN 'URL kosong' WHEN harga IS NULL OR harga <= 0 THEN 'Harga tidak valid'
                WHEN (luas_tanah <> 0 AND luas_bangunan <> 0) IS NOT TRUE THEN 'Luas tanah atau bangunan kosong'
           END AS reason
    FROM unwrapped)"""


_FLATTENED = f"WITH {flattened_cte('listing_objects')}"

NORMALIZE_PRICES = f"{_FLATTENED} SELECT object_id, harga FROM flattened"

EXTRACT_MEASURES = (
    f"{_FLATTENED} SELECT object_id, {', '.join(_MEASURES)} FROM flattened"
)

EXTRACT_COUNTS = f"{_FLATTENED} SELECT object_id, {', '.join(_COUNTS)} FROM flattened"

FLAG_FACILITIES = f"{_FLATTENED} SELECT object_id, keamanan, taman FROM flattened"

ASSEMBLE_ADDRESSES = (
    f"{_FLATTENED} SELECT object_id, alamat_teks, address_origin FROM flattened"
)

ROUTE_REJECTED_LISTINGS = (
    f"{_FLATTENED} SELECT object_id, reason IS NULL AS accepted, reason FROM flattened"
)

FLATTEN_LISTINGS = f"{_FLATTENED} SELECT object_id, snapshot_id, {ADVERT_COLUMNS} FROM flattened WHERE reason IS NULL"

ANTI_JOIN_SEEN_URLS = f"""{_FLATTENED}
SELECT object_id, snapshot_id, url_listing, harga
FROM flattened ANTI JOIN portal_listings USING (snapshot_id, url_listing) WHERE reason IS NULL"""

"""Points and geohash cells as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.text import strip_unicode_space

# The geohash alphabet: 32 symbols, five bits each.
GEOHASH_BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"

# 360 and 180 degrees in units of 1e-8 degree are 2**11 and 2**10 times this odd number.
_ODD_FACTOR = 17578125

# A WKT point as written in trip files: upper-case POINT, optional space, two tokens
# of digits, dots and minus signs in parentheses; anything may follow.
POINT_PATTERN = r"(?U)^POINT\s*\(\s*([0-9.\-]+)\s+([0-9.\-]+)\s*\)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cell_index(units: Column, bits: int, span_power_of_two: int) -> Column:
    """min(floor(units * 2**bits / (2**span_power_of_two * ODD)), 2**bits - 1), in exact integers."""
    up = max(bits - span_power_of_two, 0)
    down = max(span_power_of_two - bits, 0)
    numerator = units * F.lit(1 << up)
    denominator = F.lit(_ODD_FACTOR * (1 << down))
    quotient = F.call_function("div", numerator, denominator)
    return F.least(quotient, F.lit((1 << bits) - 1))


def _symbol_table(lon_bits: int, lat_bits: int, lon_first: bool) -> str:
    """Geohash symbols for every (lon chunk, lat chunk) pair of one 5-bit group.

    Entry ``lon_chunk * 2**lat_bits + lat_chunk`` is the symbol whose five bits
    alternate between the two chunks, starting with longitude when ``lon_first``.
    """
    symbols = []
    for lon_chunk in range(1 << lon_bits):
        for lat_chunk in range(1 << lat_bits):
            value, li, ai, take_lon = 0, lon_bits, lat_bits, lon_first
            for _ in range(5):
                if take_lon:
                    li -= 1
                    bit = (lon_chunk >> li) & 1
                else:
                    ai -= 1
                    bit = (lat_chunk >> ai) & 1
                value = (value << 1) | bit
                take_lon = not take_lon
            symbols.append(GEOHASH_BASE32[value])
    return "".join(symbols)


# Symbol tables of the two kinds of 5-bit group: longitude-first groups carry three
# longitude and two latitude bits, latitude-first groups two and three.
_LON_FIRST_SYMBOLS = _symbol_table(3, 2, True)
_LAT_FIRST_SYMBOLS = _symbol_table(2, 3, False)


def cell_indices(lon, lat, precision: int = 5) -> tuple[Column, Column]:
    """Integer cell indices (x, y) of 8-decimal (lon, lat) at the given geohash precision."""
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    lon_bits = (5 * precision + 1) // 2
    lat_bits = (5 * precision) // 2
    # Offsets shift the ranges to [0, 360] and [0, 180]; units are 1e-8 degree. The
    # values have 8 decimals, so the scaled double lies within 1e-4 of an integer
    # and rounding recovers the exact unit count without wide-decimal arithmetic.
    lon_units = F.floor((_col(lon).cast("double") + F.lit(180.0)) * F.lit(1e8) + F.lit(0.5))
    lat_units = F.floor((_col(lat).cast("double") + F.lit(90.0)) * F.lit(1e8) + F.lit(0.5))
    return _cell_index(lon_units, lon_bits, 11), _cell_index(lat_units, lat_bits, 10)


def geohash_from_indices(x, y, precision: int = 5) -> Column:
    """The geohash text of integer cell indices: bits interleaved from the top,
    longitude first, five bits per symbol."""
    x, y = _col(x), _col(y)
    lon_bits = (5 * precision + 1) // 2
    lat_bits = (5 * precision) // 2
    symbols = []
    for i in range(precision):
        lon_used, lat_used = (5 * i + 1) // 2, (5 * i) // 2
        lon_first = (5 * i) % 2 == 0
        n_lon, n_lat = (3, 2) if lon_first else (2, 3)
        lon_chunk = F.shiftright(x, lon_bits - lon_used - n_lon).bitwiseAND(F.lit((1 << n_lon) - 1))
        lat_chunk = F.shiftright(y, lat_bits - lat_used - n_lat).bitwiseAND(F.lit((1 << n_lat) - 1))
        index = lon_chunk * F.lit(1 << n_lat) + lat_chunk
        table = _LON_FIRST_SYMBOLS if lon_first else _LAT_FIRST_SYMBOLS
        symbols.append(F.lit(table).substr(index.cast("int") + 1, F.lit(1)))
    return F.concat(*symbols)


def on_globe(lon, lat) -> Column:
    """Latitude within [-90, 90] and longitude within [-180, 180]."""
    return _col(lat).between(-90, 90) & _col(lon).between(-180, 180)


def geohash(lon, lat, precision: int = 5) -> Column:
    """Standard geohash of a point given as 8-decimal longitude and latitude.

    Longitude gets ceil(5p/2) bits and latitude floor(5p/2); each index is
    min(floor((v + offset) / span * 2**bits), 2**bits - 1) evaluated exactly on the
    decimal value, so a point on a cell edge belongs to the upper cell. Bits are
    interleaved from the top, longitude first, five bits per symbol. Points off the
    globe (|lat| > 90 or |lon| > 180) get NULL.
    """
    x, y = cell_indices(lon, lat, precision)
    return F.when(on_globe(lon, lat), geohash_from_indices(x, y, precision))


def parse_point_text(text) -> tuple[Column, Column]:
    """(lon, lat) doubles of a ``POINT (lon lat)`` text; both NULL unless it matches.

    The text is stripped of Unicode white space first; trailing text after the
    closing parenthesis is ignored. A token that is not a decimal number (``1.2.3``,
    a lone ``-``) makes both numbers NULL.
    """
    lon, lat = point_numbers(strip_unicode_space(_col(text)))
    both = lon.isNotNull() & lat.isNotNull()
    return F.when(both, lon), F.when(both, lat)


def point_numbers(stripped) -> tuple[Column, Column]:
    """Each number of a point's text without white space at its ends; NULL if it is none."""
    # Text of another form gives empty tokens, which are no numbers.
    lon_token, lat_token = (F.regexp_extract(_col(stripped), POINT_PATTERN, i) for i in (1, 2))
    return lon_token.try_cast("double"), lat_token.try_cast("double")


def point_struct(lon, lat, srid: int = 4326) -> Column:
    """A geometry point as struct<lon:double, lat:double, srid:int>; x is longitude."""
    return F.struct(
        _col(lon).cast("double").alias("lon"),
        _col(lat).cast("double").alias("lat"),
        F.lit(srid).cast("int").alias("srid"),
    )

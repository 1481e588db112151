"""Geohash operations on integer cell ids.

A geohash of a given length identifies one cell of a regular grid. Jobs represent that cell by the
id ``row * columns + column``, with the origin at the south-west corner. Integers are cheaper
grouping and join keys than strings, and neighbours and parents can be computed arithmetically.
Ids are converted to geohash strings only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash alphabet, and the precision used to join hotels to weather.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
CELL_LENGTH = 4

NO_CELL = -1


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Check that the coordinates are in range. False for NaN; null or false for null input."""
    return F.expr(_valid_coordinate_sql(lat, lng))


def point_to_cell(lat: str, lng: str, length: int = CELL_LENGTH) -> Column:
    """Return the id of the cell containing the point, or ``NO_CELL`` for invalid coordinates.

    Boundary points belong to the northern or eastern cell. Latitude 90 and longitude 180 are
    clamped to the last row and column.
    """
    row_bits, column_bits = _grid_bits(length)
    cell_id = f"{_grid_index_sql(lat, 180, row_bits)} * {1 << column_bits} + {_grid_index_sql(lng, 360, column_bits)}"
    return F.expr(
        f"coalesce(if({_valid_coordinate_sql(lat, lng)}, {cell_id}, null), {NO_CELL})"
    )


def geohash_to_cell(geohash: str, length: int = CELL_LENGTH) -> Column:
    """Decode a geohash string to its cell id, or ``NO_CELL`` if it is invalid.

    Strings with uppercase letters, padding or the wrong length are invalid.
    """
    terms = []
    for char_position, positions in enumerate(_bit_positions(length), start=1):
        mask_by_digit = (
            sum(
                (digit >> bit & 1) << position for bit, position in enumerate(positions)
            )
            for digit in range(len(ALPHABET))
        )
        lookup_table = ", ".join(f"{mask}L" for mask in mask_by_digit)
        digit = f"instr('{ALPHABET}', substr({geohash}, {char_position}, 1))"
        terms.append(f"get(array({lookup_table}), {digit} - 1)")
    is_valid = F.col(geohash).rlike(rf"\A[{ALPHABET}]{{{length}}}\z")
    return F.coalesce(F.when(is_valid, F.expr(" + ".join(terms))), F.lit(NO_CELL))


def cell_to_geohash(cell: str, length: int = CELL_LENGTH) -> Column:
    """Encode a cell id as a geohash string, or null for ``NO_CELL``."""
    letters = ", ".join(f"'{letter}'" for letter in ALPHABET)
    digits = (
        " + ".join(
            f"getbit({cell}, {pos}) * {1 << bit}" for bit, pos in enumerate(positions)
        )
        for positions in _bit_positions(length)
    )
    geohash_sql = " || ".join(f"array({letters})[{digit}]" for digit in digits)
    return F.when(F.col(cell) != NO_CELL, F.expr(geohash_sql))


def parent_cell(cell: str, length: int, parent_length: int) -> Column:
    """Return the id of the enclosing cell at ``parent_length``, preserving ``NO_CELL``."""
    row_bits, column_bits = _grid_bits(length)
    parent_row_bits, parent_column_bits = _grid_bits(parent_length)
    row = F.shiftright(cell, column_bits + row_bits - parent_row_bits)
    column = F.shiftright(
        F.col(cell) % (1 << column_bits), column_bits - parent_column_bits
    )
    parent_id = row * (1 << parent_column_bits) + column
    return F.when(F.col(cell) != NO_CELL, parent_id).otherwise(NO_CELL)


def shift_cell(cell: str, north_offset: str, east_offset: str) -> Column:
    """Offset a cell, wrapping at the antimeridian. Null beyond a pole or for ``NO_CELL``."""
    row_bits, column_bits = _grid_bits(CELL_LENGTH)
    row = f"(shiftright({cell}, {column_bits}) + {north_offset})"
    shifted_id = (
        f"{row} * {1 << column_bits} + pmod({cell} + {east_offset}, {1 << column_bits})"
    )
    in_bounds = f"{cell} != {NO_CELL} and {row} >= 0 and {row} < {1 << row_bits}"
    return F.expr(f"if({in_bounds}, {shifted_id}, null)")


def _grid_bits(length: int) -> tuple[int, int]:
    """Return the number of row bits and column bits in a geohash of the given length."""
    if not 1 <= length <= 12:
        raise ValueError(f"A geohash has 1 to 12 characters, not {length}")
    return 5 * length // 2, (5 * length + 1) // 2


def _valid_coordinate_sql(lat: str, lng: str) -> str:
    return f"{lat} >= -90D and {lat} <= 90D and {lng} >= -180D and {lng} <= 180D"


def _grid_index_sql(degrees: str, span: int, bits: int) -> str:
    """Return the SQL expression for a coordinate's grid index along one axis.

    The cell size is exact in floating point, but division can round a value just below a cell
    boundary up to it. Multiplying back is exact and detects those cases.
    """
    n_cells = 1 << bits
    cell_size = f"{span / n_cells!r}D"
    estimate = f"floor({degrees} / {cell_size})"
    return f"least({estimate} - int({estimate} * {cell_size} > {degrees}) + {n_cells // 2}, {n_cells - 1})"


def _bit_positions(length: int) -> list[list[int]]:
    """Return each character's five bit positions in the cell id, least significant bit first."""
    row_bits, column_bits = _grid_bits(length)
    msb_positions = (column_bits - 1, column_bits + row_bits - 1)
    interleaved = [msb_positions[i % 2] - i // 2 for i in range(5 * length)]
    return [interleaved[start : start + 5][::-1] for start in range(0, 5 * length, 5)]

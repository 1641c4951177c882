"""Helpers over snapshot cells: phone numbers and room numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of each floor of a building, floors 1 to 5.
FLOOR_ZONES = {1: "Hall", 2: "Back Yard", 3: "Developers Zone", 4: "Kitchen", 5: "Meeting Room"}


def phone_digits(phone: Column) -> Column:
    """The ASCII digits of a phone cell, everything else removed."""
    return F.regexp_replace(phone, "[^0-9]", "")


def format_phone(phone: Column) -> tuple[Column, Column]:
    """(formatted, valid) for a phone cell.

    Ten digits format as ddd-ddd-dddd; the number is valid when the middle
    group holds no 9 and is not 000 and the last four digits are not all the
    same.  Any other digit count gives (null, false); a null cell (null, null).
    """
    d = phone_digits(phone)
    ten = F.length(d) == 10
    middle = F.substring(d, 4, 3)
    last = F.substring(d, 7, 4)
    formatted = F.when(ten, F.concat_ws("-", F.substring(d, 1, 3), middle, last))
    valid_ten = (~middle.contains("9")) & (middle != "000") & (~last.rlike("^([0-9])\\1{3}$"))
    valid = F.when(phone.isNull(), F.lit(None).cast("boolean")).when(ten, valid_ten).otherwise(F.lit(False))
    formatted = F.when(phone.isNull(), F.lit(None).cast("string")).otherwise(formatted)
    return formatted, valid


def room_floor(room_number: Column) -> Column:
    """Floor of a room 101..599 (its first digit); null otherwise."""
    return F.when(room_number.between(101, 599), F.floor(room_number / 100).cast("long"))


def floor_zone(floor: Column) -> Column:
    """Zone name of a derived floor, null outside floors 1 to 5."""
    expr = None
    for number, name in FLOOR_ZONES.items():
        expr = (F.when(floor == number, F.lit(name)) if expr is None else expr.when(floor == number, F.lit(name)))
    return expr

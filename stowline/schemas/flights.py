"""Flight data lake schemas: 109 columns per scheduled flight, partitioned by year."""

from stowline.schemas.spec import Field, TableSpec

# On-time performance columns, in file order. Flight numbers and hhmm times are strings
# to preserve leading zeros.
_COLUMNS = """
    yr int, quarter int, month int, dayofmonth int, dayofweek int, flightdate string,
    uniquecarrier string, airlineid bigint, carrier string, tailnum string, flightnum string,
    originairportid bigint, originairportseqid bigint, origincitymarketid bigint, origin string,
    origincityname string, originstate string, originstatefips string, originstatename string,
    originwac int,
    destairportid bigint, destairportseqid bigint, destcitymarketid bigint, dest string,
    destcityname string, deststate string, deststatefips string, deststatename string, destwac int,
    crsdeptime string, deptime string, depdelay int, depdelayminutes int, depdel15 int,
    departuredelaygroups int, deptimeblk string, taxiout int, wheelsoff string,
    wheelson string, taxiin int, crsarrtime int, arrtime string, arrdelay int,
    arrdelayminutes int, arrdel15 int, arrivaldelaygroups int, arrtimeblk string,
    cancelled int, cancellationcode string, diverted int, crselapsedtime int,
    actualelapsedtime int, airtime int, flights int, distance int, distancegroup int,
    carrierdelay int, weatherdelay int, nasdelay int, securitydelay int, lateaircraftdelay int,
    firstdeptime string, totaladdgtime int, longestaddgtime int,
    divairportlandings int, divreacheddest int, divactualelapsedtime int, divarrdelay int,
    divdistance int,
    div1airport string, div1airportid bigint, div1airportseqid bigint, div1wheelson string,
    div1totalgtime int, div1longestgtime int, div1wheelsoff string, div1tailnum string,
    div2airport string, div2airportid bigint, div2airportseqid bigint, div2wheelson string,
    div2totalgtime int, div2longestgtime int, div2wheelsoff string, div2tailnum string,
    div3airport string, div3airportid bigint, div3airportseqid bigint, div3wheelson string,
    div3totalgtime int, div3longestgtime int, div3wheelsoff string, div3tailnum string,
    div4airport string, div4airportid bigint, div4airportseqid bigint, div4wheelson string,
    div4totalgtime int, div4longestgtime int, div4wheelsoff string, div4tailnum string,
    div5airport string, div5airportid bigint, div5airportseqid bigint, div5wheelson string,
    div5totalgtime int, div5longestgtime int, div5wheelsoff string, div5tailnum string
"""

# Partition column. It is a string because late or misfiled reports use values like "unknown".
YEAR = Field("year")

FLIGHTS = TableSpec(
    "flights", (*(Field(*column.split()) for column in _COLUMNS.split(",")), YEAR)
)

MONTH_PARTITION = Field("mon", "bigint")

# Only the leading date columns of the monthly CSV files are declared.
CALENDAR = TableSpec(
    "flight_calendar",
    (
        Field("year", "bigint"),
        Field("quarter", "bigint"),
        Field("month", "bigint"),
        Field("day_of_month", "bigint"),
        MONTH_PARTITION,
    ),
)

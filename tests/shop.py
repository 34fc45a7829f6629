"""Three daily CSV batches for a small sample shop. All names and addresses are synthetic."""

from __future__ import annotations

from datetime import date

from starmill.schemas import SOURCES_BY_TABLE
from starmill.sources.input_root import batch_folder_name
from starmill.sources.registry import DEFAULT_REGISTRY

DAY_1 = date(2018, 5, 8)
DAY_2 = date(2018, 5, 9)
DAY_3 = date(2018, 5, 12)

_GEOGRAPHY = {
    "countries": ["1;Northland;NA", "2;Südmark;SM"],
    "cities": ["10;Alder;00420;1", "20;Birch;51000;2", "30;Cedar;77000;9"],
}

RECORDS = {
    DAY_1: {
        **_GEOGRAPHY,
        "categories": ["1|Tools", "2|Toys"],
        "customers": [
            "1;Ana;;Reed;10;1 Elm",
            "2;Bo;K;Shaw;20;2 Oak",
            "3;Cy;L;Tate;30;3 Ash",
        ],
        "employes": [
            "1;Eli;A;Voss;1980-02-03 00:00:00.000;M;10;2012-01-02 03:04:05.670",
            "2;Fay;B;Webb;1985-06-07 00:00:00.000;F;20;2014-05-06 07:08:09.100",
        ],
        "products": [
            "1;Clamp;0.35;1;Low;2018-01-01 00:00:00;Durable;False;0",
            "1;Clamp;0.30;1;Low;2017-01-01 00:00:00;Durable;False;0",
            "2;Kite;1,200.50;2;High;2018-02-01 00:00:00;Weak;True;30",
            "3;Rope;5.00;7;Low;;;;",
            "3;Rope;6.00;7;Low;2018-03-01 00:00:00;;;",
        ],
        "sales": [
            "100;1;1;1;3;0.10;0;20180508;T100",
            "101;2;2;2;2;;0;20180508;T101",
            "101;2;2;2;5;;0;20180508;T101",
            "102;9;9;9;1;0;0;19991231;T102",
        ],
    },
    DAY_2: {
        **_GEOGRAPHY,
        "customers": [
            "1;Ana;;Reed;10;1 Elm",
            "2;Bo;;Shaw;20;2 Oak",
            "4;Di;M;Uhl;10;4 Fir",
        ],
        "employes": [
            "1;Eli;A;Voss;1980-02-03;M;10;2012-01-02 03:04:05.670",
            "2;Fay;B;Webb;1985-06-07;F;30;2014-05-06 07:08:09.100",
        ],
        "products": ["1;Clamp;0.40;1;Low;2016-01-01 00:00:00;Durable;False;0"],
        "sales": ["100;1;1;1;9;0;0;20180509;T100", "103;2;2;1;10;0.25;0;20180508;T103"],
    },
    # No sales or geography, only the late-arriving customer and product referenced by sale 102.
    DAY_3: {
        "customers": ["9;Gus;;Yoon;10;9 Yew"],
        "products": ["9;Vise;2.50;1;Low;;;;"],
    },
}


def build_batch_files(day: date, **overrides: list[str]) -> dict[str, str]:
    """Return one batch's CSV contents by path, overriding the records of the given sources."""
    files = {}
    for source_name, lines in (RECORDS.get(day, {}) | overrides).items():
        route = DEFAULT_REGISTRY[source_name]
        header = route.delimiter.join(SOURCES_BY_TABLE[route.table].columns)
        files[
            f"{batch_folder_name(day)}/{batch_folder_name(day)}.{source_name}.csv"
        ] = "\n".join([header, *lines])
    return files


def build_shop_files(*days: date) -> dict[str, str]:
    """Return the sample CSV contents by path for the given batch dates."""
    return {
        path: content
        for day in days
        for path, content in build_batch_files(day).items()
    }

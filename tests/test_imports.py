"""Tests for importing spreadsheet exports and database tables. All sheet data is synthetic."""

import pytest

from fleetspark.cli import main
from fleetspark.config import DEFAULT_SETTINGS
from fleetspark.jobs.imports import import_forms, import_sheet
from fleetspark.queries.intake import intake_harmonize
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_embedded_database_url,
    collect_as_dicts,
)

FORM_EXPORTS = {
    "S1": "Plate Number (1),Plate Number,ODO / KM,Nama Part yang diganti,Part lain yang diganti (2)\n"
    ",b1a,1.200,Ban,Rem",
    "S2": "Plat Nomor,Email address,2. Part lain yang diganti,Consummable Part yang diganti\nb2a,x,Rem,Ban",
    "S3": "Plate Number,Slow Moving Part (H1),Fast Moving Part (H5),Total Biaya Perbaikan \nb3a,Rem,Ban,75k",
    "S4": "Plat Nomor,Status,Status SPK,Bengkel Tujuan,Nama Sparepart\n"
    "b4a,Completed,,Kios,Ban\nb9z,Open,Completed,Kios,",
    "S5": "Plat Kendaraan / Vin,Sparepart yang diganti - H3 ONLY\nb5a,Ban",
    "S6": "Plate Number,SparePart Changes,SparePart Name\nb6a,Ban,ban",
    "S7": "Plat Number,Consumable Part yang Diganti ALL,Part lain yang di ganti (1)\nb7a,Ban,Rem",
    "S8": "Plat Kendaraan / VIN,ALL SPAREPART,Perbaikan & Rpc\nb8a,Ban,bocor",
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def export(folder, **files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def test_imports_all_forms_with_source_specific_headers(spark, warehouse, tmp_path):
    for source in DEFAULT_SETTINGS.forms:
        export(tmp_path / "forms" / source, responses=FORM_EXPORTS[source])
    assert import_forms(warehouse, str(tmp_path / "forms"))["rows"] == 9
    assert warehouse.read("intake_forms").schema == SCHEMAS["intake_forms"]

    rows = intake_harmonize(spark, warehouse).orderBy("row_id").collect()
    assert [row.vehicle_license_plate for row in rows] == [
        f"B {number} A" for number in range(1, 9)
    ]
    assert [row.item_name for row in rows] == ["Ban, Rem"] * 3 + ["Ban"] * 3 + [
        "Ban, Rem",
        "Ban",
    ]
    assert (rows[0].odometer, rows[7].customer_problems) == (1200, "bocor")


def test_import_sheet_preserves_row_order_across_files_with_different_headers(
    warehouse, tmp_path
):
    folder = export(
        tmp_path / "assets",
        a="Plat Nomor,Tempat Sewa Unit,Engine No,Catatan\nB 2 B,GEL,007,x\nB 1 A,, ,y\n",
        b="MODEL,Plate Number\nH3,B 0 C\n",
    )
    import_sheet(warehouse, "assets", folder)
    rows = (
        warehouse.read("assets")
        .select("row_id", "plate", "customer_type", "engine_no", "bike_type")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (1, "B 2 B", "GEL", "007", None),
        (2, "B 1 A", None, " ", None),
        (3, "B 0 C", None, None, "H3"),
    ]


@pytest.mark.parametrize(
    ("files", "error"),
    [
        ({"good": "id,name\nL2,Kios\n", "cut": ""}, OSError),
        ({"other": "a,b\n1,2\n"}, ValueError),
    ],
    ids=["unreadable file", "wrong sheet"],
)
def test_invalid_import_leaves_table_unchanged(warehouse, tmp_path, files, error):
    import_sheet(
        warehouse,
        "workshops",
        export(tmp_path / "first", sites="id,name\nL1,Talvira\n"),
    )
    with pytest.raises(error):
        import_sheet(warehouse, "workshops", export(tmp_path / "second", **files))
    assert [row.location_id for row in warehouse.read("workshops").collect()] == ["L1"]


def test_database_export_import_round_trip(odd, tmp_path):
    config_path = tmp_path / "database.toml"
    config_path.write_text(
        f'url = "{create_embedded_database_url(odd.spark)}"\nconnections = 2\n'
    )
    common_args = ["--inputs", str(odd.folder), "--warehouse", str(tmp_path)]
    db_args = ["--database", str(config_path)]
    for _ in range(2):
        main(
            [
                *common_args,
                "export-table",
                "roadside_calls",
                "--full-refresh",
                *db_args,
            ],
            odd.spark,
        )
    query_args = ["calls", "SELECT * FROM roadside_calls", "--split-by", '"call_id"']
    main([*common_args, "import-query", *query_args, *db_args], odd.spark)
    assert_same_rows(
        collect_as_dicts(Warehouse(odd.spark, tmp_path).read("calls")),
        odd.tables["roadside_calls"],
    )

"""Nearest plankton communities, on samples made up for the test."""

from aquaqc.plans import biology
from aquaqc.schemas import LAB_TABLES

FIELD = {  # (loc_id, sample_num): density by taxon
    ("A", "20240601-1"): {"t1": 10.0, "t2": 0.0, "t3": None},
    ("B", "20240605-1"): {"t2": 10.0},
    ("B", "20240609-1"): {"t4": 5.0},  # eight days after the first QC sample
    ("C", "20240605-1"): {"t2": 10.0},
    (None, "20240520-9"): {"t5": 3.0},
    ("D", "20240520-9"): {"t6": 0.0},  # nothing found, so no sample
}
QC = {  # (loc_id, qc_sample, assoc_samp): density by taxon
    ("A", "20240601-Q", "20240601-1"): {"t2": 10.0, "t1": 2.0},
    ("A", "20240602-Q", "20240601-1"): {"t9": 1.0},  # shares no taxon with any sample
    ("A", "20240603-Q", "missing"): {"t4": 5.0},
    (None, "20200101-Q", "20240520-9"): {"t5": 3.0},  # only its own sample is a candidate
    ("D", "20100101-Q", "20240520-9"): {"t6": 1.0},  # no candidate
    ("A", "20240604-Q", "20240601-1"): {"t1": 0.0},  # nothing found
}


def write(spark, folder, name, rows):
    columns = LAB_TABLES[name].names
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], LAB_TABLES[name]).write.parquet(
        f"{folder}/{name}.parquet")


def test_nearest_sample_of_each_qc_sample(spark, tmp_path):
    taxa = [dict(loc_id=loc, sample_num=num, sample_type="PQN", taxacode=t, density=d)
            for (loc, num), own in FIELD.items() for t, d in own.items()]
    write(spark, tmp_path, "bioresults", taxa + taxa[:2] + [{**taxa[3], "sample_type": "BMI", "density": 99.0}])
    header = dict(qc_type="DUP", sample_type="PQN")
    write(spark, tmp_path, "qc_biosamples", [dict(loc_id=l, qc_sample=q, assoc_samp=a, **header) for l, q, a in QC] * 2)
    write(spark, tmp_path, "qc_bioresults", [dict(loc_id=l, qc_sample=q, taxacode=t, density=d, **header)
                                             for (l, q, _), own in QC.items() for t, d in own.items()])
    rows = biology.swapped_plankton_samples(spark, str(tmp_path)).collect()
    found = {r["qc_sample"]: tuple(r)[5:] for r in rows}
    near = 1 - 2 * 10 / 22
    assert len(rows) == 5 and found == {
        "20240601-Q": (1 - 2 * 2 / 22, "B", "20240605-1", near, True),
        "20240602-Q": (1.0, "A", "20240601-1", 1.0, False),
        "20240603-Q": (None, "B", "20240609-1", 0.0, None),
        "20200101-Q": (0.0, None, "20240520-9", 0.0, False),
        "20100101-Q": (None, None, None, None, None),
    }

"""The QC rules as Column expressions.

Each rule is a pure function of columns, so it runs inside whole-stage codegen
wherever it is used.  Conditions follow an ordered list in which the first true
test wins and a NULL test is skipped, which is exactly a ``when`` chain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquaqc.config import FAIL, NO_LOQ, PASS, QCRules
from aquaqc.functions.nulls import if_else, in_set


def trim_whitespace(col: Column) -> Column:
    """Strip leading and trailing white space of any kind, not only spaces."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def impute_half_loq(value: Column, loq: Column, rules: QCRules) -> Column:
    """A non-detect (NULL value) becomes a fraction of its own LOQ."""
    return F.coalesce(value, F.lit(rules.nd_factor) * loq)


def dms_to_decimal(deg: Column, minutes: Column, seconds: Column, west: bool = False) -> Column:
    """Degrees, minutes and seconds to decimal degrees; any NULL part gives NULL."""
    dd = deg + minutes / F.lit(60.0) + seconds / F.lit(3600.0)
    return -dd if west else dd


def rpd(q: Column, f: Column) -> Column:
    """Relative percent difference of the magnitudes, 0..200; 0 when both are 0."""
    s = F.abs(q) + F.abs(f)
    d = F.abs(F.abs(q) - F.abs(f))
    return (
        F.when(q.isNull() | f.isNull(), F.lit(None).cast("double"))
        .when(s == 0, F.lit(0.0))
        .otherwise(d / (s / F.lit(2.0)) * F.lit(100.0))
    )


def criteria1(qc_type: Column, parameter: Column, q: Column, loq: Column, r: Column,
              rules: QCRules) -> Column:
    """First tier: blanks against the LOQ, replicates and ORP against the RPD limit."""
    blank = in_set(qc_type, rules.blank_types)
    rep = in_set(qc_type, rules.replicate_types)
    chain = F.when(blank & loq.isNull(), F.lit(None).cast("string"))
    chain = chain.when(blank & (q >= loq), F.lit(FAIL))
    if rules.unpaired_is_null:
        chain = chain.when(rep & r.isNull(), F.lit(None).cast("string"))
    chain = chain.when(rep & (r > rules.rpd_limit), F.lit(FAIL))
    chain = chain.when((parameter == rules.rpd_always_parameter) & (r > rules.rpd_limit), F.lit(FAIL))
    return chain.otherwise(F.lit(PASS))


def criteria2(c1: Column, qc_type: Column, q: Column, f: Column, loq: Column, r: Column,
              rules: QCRules) -> Column:
    """Second tier: a failed replicate is retested by concentration band."""
    rep = in_set(qc_type, rules.replicate_types)
    band = F.lit(rules.band_factor) * loq
    diff_limit = F.lit(rules.diff_factor) * loq
    aq, af = F.abs(q), F.abs(f)
    d = F.abs(aq - af)
    if rules.symmetric_low_band:
        low = ((aq < band) | (af < band)) & (d > diff_limit)
    else:
        low = (aq < band) | ((af < band) & (d > diff_limit))
    chain = F.when(c1 == PASS, F.lit(None).cast("string"))
    if rules.unpaired_is_null:
        chain = chain.when(c1.isNull() & rep, F.lit(None).cast("string"))
    return (
        chain.when(loq.isNull(), F.lit(NO_LOQ))
        .when(~rep, c1)
        .when((q == 0) & (f == 0), F.lit(PASS))
        .when((aq >= band) & (af >= band) & (r > rules.rpd_limit), F.lit(FAIL))
        .when(low, F.lit(FAIL))
        .otherwise(F.lit(PASS))
    )


def overall_status(c1: Column, c2: Column) -> Column:
    """Combine the tiers: a first-tier pass stands; the sentinel falls back to the first tier."""
    return F.when(c1 == PASS, F.lit(PASS)).when(c2 == NO_LOQ, c1).otherwise(c2)


def qc_group(sample_type: Column, qc_type: Column, field_lab_id: Column, rules: QCRules) -> Column:
    """Report group of a screened row; NULL when the row belongs to none."""
    return (
        F.when(sample_type == rules.sediment_type, F.lit("Sediment"))
        .when(sample_type.isNull() | qc_type.isNull(), F.lit(None).cast("string"))
        .when((qc_type == "DUP") & (field_lab_id == rules.field_lab), F.lit("Phys_DUP"))
        .when((qc_type == "DUP") & field_lab_id.isNotNull(), F.lit("Chem_DUP"))
        .when(qc_type == "DUP", F.lit(None).cast("string"))
        .otherwise(qc_type)
    )


def bray_curtis_index(a: Column, b: Column, c: Column) -> Column:
    """Bray-Curtis dissimilarity from field sum A, QC sum B and summed minima C."""
    return F.when(a + b == 0, F.lit(0.0)).otherwise(F.lit(1.0) - F.lit(2.0) * c / (a + b))


def bray_curtis_result(index: Column, rules: QCRules) -> Column:
    return if_else(index <= rules.bray_curtis_limit, F.lit(PASS), F.lit(FAIL))


def ratio(num: Column, den: Column) -> Column:
    """num/den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))

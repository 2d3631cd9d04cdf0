"""Explicit schemas of the study's input tables.

Every reader uses these instead of schema inference, so a job fails fast on a
column that changed type rather than silently producing strings.
"""

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

# Cognition score columns in the clinic sheet's order; the order matters because
# the standardised block is the positional range cvf..cdt.
COGNITION_SCORES = [
    "mmse", "moca", "cvf", "vrdr", "vrc", "vst1", "vst2", "vst3",
    "tmta", "tmtb", "bnt", "avltdr", "cdt",
]


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEMOGRAPHICS = _struct(
    ("id", _L), ("location", _S), ("date_birth", _S), ("date_mri", _S), ("sex", _S),
    ("education", _D), ("hypertension", _I), ("diabetes", _I), ("vascular_burden", _I),
    ("abeta42", _D), ("abeta40", _D), ("ptau181", _D), ("gfap", _D), ("nfl", _D),
)
COGNITION = _struct(("id", _L), *[(c, _D) for c in COGNITION_SCORES])
VOLUMES = _struct(
    ("id", _L), ("vscale", _D), ("gmv", _D), ("wmv", _D), ("csfv", _D), ("icv", _D), ("wmh", _D),
)
REGIONAL = _struct(("id", _L), ("measure", _S), ("region", _I), ("value", _D))
FILES = _struct(
    ("id", _S), ("modal", _S), ("name", _S), ("path", _S), ("length", _L),
    ("mtime", T.TimestampType()),
)
SUBJECT_TEXTS = _struct(("id", _S), ("kind", _S), ("path", _S), ("text", _S))
VOXELS = _struct(
    ("id", _L), ("image", _S), ("x", _I), ("y", _I), ("z", _I), ("t", _I), ("value", _D),
)
GRID = _struct(
    ("id", _L), ("image", _S), ("nx", _I), ("ny", _I), ("nz", _I),
    ("dx", _D), ("dy", _D), ("dz", _D),
)
ATLAS = _struct(("atlas", _S), ("x", _I), ("y", _I), ("z", _I), ("label", _I))
GRADIENTS = _struct(
    ("id", _L), ("t", _I), ("bval", _D), ("gx", _D), ("gy", _D), ("gz", _D),
)
AFFINE = _struct(("id", _L), ("matrix", T.ArrayType(_D)))
DISPLACEMENT = _struct(
    ("id", _L), ("x", _I), ("y", _I), ("z", _I), ("ux", _D), ("uy", _D), ("uz", _D),
)
REGION_REPORTS = _struct(("id", _L), ("atlas", _S), ("text", _S))

TABLES = {
    "demographics": DEMOGRAPHICS,
    "cognition": COGNITION,
    "volumes": VOLUMES,
    "regional": REGIONAL,
    "files": FILES,
    "subject_texts": SUBJECT_TEXTS,
    "voxels": VOXELS,
    "grid": GRID,
    "atlas": ATLAS,
    "gradients": GRADIENTS,
    "affine": AFFINE,
    "displacement": DISPLACEMENT,
    "region_reports": REGION_REPORTS,
}

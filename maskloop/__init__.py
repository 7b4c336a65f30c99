"""maskloop: Spark jobs for the data loop around a promptable image-segmentation model.

The package ingests and checks image/annotation corpora, validates user-corrected masks,
compiles training datasets, scores predicted masks, gates models, and monitors live
traffic for drift, alert and rollback conditions.  Every operator is a function from
DataFrames to DataFrames; the ``plans`` package binds operators to a folder of tables.
"""

__version__ = "0.1.0"

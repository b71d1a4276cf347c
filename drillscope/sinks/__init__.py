"""Writers: flat CSV with a BOM, atomic table bundles, one text or CSV file per key, and a landed table merged in place."""

from drillscope.sinks.files import write_csv_files, write_text_files
from drillscope.sinks.writers import publish_bundle, write_documents, write_flat_csv, write_per_learner

__all__ = ["publish_bundle", "write_csv_files", "write_documents", "write_flat_csv", "write_per_learner", "write_text_files"]

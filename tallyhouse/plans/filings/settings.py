"""Per-deployment configuration for the filing load."""

from dataclasses import dataclass

from tallyhouse.plans.filings.layout import SWAP_FORMAT, FilingFormat


@dataclass(frozen=True)
class Notice:
    """Subject and body templates with optional `{file_name}` and `{errors}` placeholders."""

    subject: str
    body: str


@dataclass(frozen=True)
class FilingSettings:
    """Paths, naming conventions, file format and notification templates for the filing load."""

    landing_prefix: str = "filings/"
    staging_folder: str = "s3://staging/sdros"
    archive_folder: str = "sdros"
    file_group_prefix: str = "SDROS_"
    table_prefix: str = "os_"
    data_stream: str = "SDR"
    # Capture groups: asset class, filer and file date.
    name_pattern: str = "SDROS_([^_]*)_([^_]*)_([0-9]{8})"
    asset_classes: tuple[str, ...] = ("CO", "CR", "EQ", "FX", "IR")
    product_classes: tuple[str, ...] = ("CR", "FX", "IR")
    format: FilingFormat = SWAP_FORMAT
    max_bad_lines: int = 100_000
    success: Notice = Notice(
        "Data load completed successfully.",
        "Data load of file - {file_name} - completed successfully.",
    )
    failure: Notice = Notice(
        "Data load failed.",
        "Data load of file - {file_name} - failed. The error message is - {errors}",
    )


DEFAULTS = FilingSettings()

"""Detection of licence texts and notices in documents."""

from shelfrank.llm.licenses.scanning import LicenseSettings, scan_licenses
from shelfrank.llm.licenses.templates import Template, standard_templates

__all__ = ["LicenseSettings", "Template", "scan_licenses", "standard_templates"]

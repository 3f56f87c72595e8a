"""Default licence templates, named by SPDX identifier where one exists."""

import tomllib
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

# The names and versions of the GNU licences.
_GNU_LICENSES = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}

# Creative Commons licence conditions, the combinations in use, and their versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


class Template(NamedTuple):
    """A licence text or notice. A match must include all ``key_terms``, which distinguish it from similar licences."""

    license: str
    text: str
    key_terms: str = ""


def _gnu_notices() -> Iterator[Template]:
    for short_name, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            spdx_id = f"{short_name}-{float(version)}"
            key_terms = f"GNU {name} {version}"
            yield Template(
                spdx_id, f"licensed under the GNU {name}, version {version}", key_terms
            )
            yield Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
            yield Template(
                spdx_id,
                f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
                f"published by the Free Software Foundation, either version {version} of the License",
                key_terms,
            )


def _creative_commons_notices() -> Iterator[Template]:
    for short_name in _CC_LICENSES:
        name = "-".join(
            _CC_CONDITIONS[condition] for condition in short_name.split("-")
        )
        for version in _CC_VERSIONS:
            spdx_id = f"CC-{short_name}-{version}"
            title = f"Creative Commons {name} {version}"
            yield Template(spdx_id, f"licensed under {spdx_id}", spdx_id)
            yield Template(spdx_id, f"licensed under a {title} License", title)


def standard_templates() -> list[Template]:
    """Return the GNU and Creative Commons notices, plus the templates listed in ``templates.toml``."""
    config = tomllib.loads(
        files(__package__).joinpath("templates.toml").read_text(encoding="utf-8")
    )
    return [
        *_gnu_notices(),
        *_creative_commons_notices(),
        *(Template(**entry) for entry in config["template"]),
    ]

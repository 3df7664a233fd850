"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license phrase and its label. `verbatim` also requires a word-for-word match."""

    label: str
    wording: str
    verbatim: bool = False


# Names of common public licenses and sentences from their standard notices.
LICENSE_TEMPLATES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "Apache License, Version 2", verbatim=True),
    LicenseTemplate("apache-2", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "apache-2",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS',
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0 International"),
    LicenseTemplate("cc-by-nc", "CC BY-NC", verbatim=True),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "under the MIT License", verbatim=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

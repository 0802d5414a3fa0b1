"""License text templates used by the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license text that matches spans with a similarity of at least ``min_similarity``. 1 requires every word.

    Templates in the same ``family`` have similar wording, so a span is assigned only to the most similar one.
    """

    label: str
    text: str
    min_similarity: float = 1.0
    family: str | None = None


# Short phrases that name a license or reserve rights.
BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)
OTHER_PHRASES = (
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl-2", "Mozilla Public License, Version 2"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nc-sa", "CC BY-NC-SA"),
    Template("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    Template("cc-by-nc-nd", "CC BY-NC-ND"),
    Template("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    Template("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivs"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of the standard notices. Fuzzy-matched, since copies often have names filled in or words changed.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        0.7,
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        0.7,
    ),
    *(
        Template(
            label,
            f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the {name}"
            " Public License as published by the Free Software Foundation",
            0.7,
            family="gnu",
        )
        for label, name in {
            "gpl": "GNU General",
            "lgpl": "GNU Lesser General",
            "agpl": "GNU Affero General",
        }.items()
        for work_type in ("program", "library")
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
        0.7,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)

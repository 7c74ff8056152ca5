"""Licence notices and terms that documents are matched against, by label."""

# Phrases that name a licence outright.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# What the BSD licences begin with; the next words tell how many clauses there are.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided"
)

# Words in double braces tell a notice from those of other licences; without them its label is not given.
TEMPLATES = {
    "mit": [
        "Released under {{the MIT License}}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "{{substantial portions of the Software}}.",
    ],
    "apache-2": [
        "Licensed under {{the Apache License, Version 2.0}}.",
        "Licensed under {{the Apache License, Version 2.0}} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "gpl-3": [
        "This work is licensed under {{the GNU General Public License, version 3}}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of {{the GNU General "
        "Public License as published by the Free Software Foundation, either version 3}} of the License, or (at your "
        "option) any later version.",
    ],
    "gpl-2": [
        "This program is free software; you can redistribute it and/or modify it under the terms of {{the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of}} the License, or (at your "
        "option) any later version.",
    ],
    "lgpl-2": [
        "This library is free software; you can redistribute it and/or modify it under the terms of {{the GNU Library "
        "General Public License as published by the Free Software Foundation; either version 2 of}} the License, or "
        "(at your option) any later version.",
    ],
    "lgpl-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of {{the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1}} of the License, or "
        "(at your option) any later version.",
    ],
    "lgpl-3": [
        "This library is free software: you can redistribute it and/or modify it under the terms of {{the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3}} of the License, or "
        "(at your option) any later version.",
    ],
    "agpl-3": [
        "This program is free software: you can redistribute it and/or modify it under the terms of {{the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3}} of the License, or "
        "(at your option) any later version.",
    ],
    "bsd-2-clause": [
        f"{_BSD} {{{{with the distribution. THIS SOFTWARE IS PROVIDED BY}}}} THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
        "\"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ],
    "bsd-3-clause": [
        f"{_BSD} {{{{with the distribution. {number} Neither the name of}}}} the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission." for number in ("", "3.")
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, {{provided that the above copyright notice and this permission notice appear}} in all copies.",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of {{the Mozilla Public License, v. 2.0}}. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "cc-by-nc": [
        "Licensed under {{CC BY-NC 4.0}}.",
        "This work is licensed under a Creative Commons {{Attribution-NonCommercial 4.0}} International License.",
    ],
    "cc-by": ["This work is licensed under a Creative Commons {{Attribution 4.0}} International License."],
    "cc-by-sa": ["This work is licensed under a Creative Commons {{Attribution-ShareAlike 4.0}} International License."],
}

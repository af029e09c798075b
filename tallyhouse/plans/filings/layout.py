"""Field definitions and supported layout versions of the filing format."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from tallyhouse.functions.field_types import (
    BIGINT,
    DATE,
    INT,
    TIMESTAMP,
    FieldType,
    decimal_type,
)

DEFAULT_TEXT_LIMIT = 500

_TYPES = {
    field_type.name: field_type
    for field_type in (BIGINT, INT, decimal_type(28, 10), DATE, TIMESTAMP)
}

# The fields of the swap filing format, in file order. See `parse_fields` for the syntax.
_SWAP_FIELDS = """
    recordid:bigint auditid:50 filegroupid:10 filedt:date sdrid:10 cld:1 cntrlcp:20 clracctor:4
    clrmbr:72 clrswapusis clrswaputis origswapusi:42 origswaputi:52 origswapsdrid:20
    clrrcptts:timestamp clrexcexemptcp1 clrexcexemptcp2 cp1:72 cp2:72 cp2idsrc:4 cp1finentind:5
    cp2finentind:5 buyerid:72 sellerid:72 pyridleg1:72 pyridleg2:72 recridleg1:72 recridleg2:72
    cp1fedentind:5 cp2fedentind:5 custbskind:5 actntyp:4 evttyp:4 amdind:5 evtid:52 evtts:timestamp
    notlamtleg1:decimal notlamtleg2:decimal notlccyleg1:3 notlccyleg2:3 notlamtefctassoeffdtleg1
    notlamtefctassoeffdtleg2 effdtnotlamtleg1 effdtnotlamtleg2 enddtnotlamtleg1 enddtnotlamtleg2
    callamtleg1:decimal callamtleg2:decimal callccyleg1:3 callccyleg2:3 putamtleg1:decimal
    putamtleg2:decimal putccyleg1:3 putccyleg2:3 notlqtyleg1 notlqtyleg2 qtyfreqleg1 qtyfreqleg2
    qtyfreqmultleg1 qtyfreqmultleg2 qtyuomleg1 qtyuomleg2 totnotlqtyleg1:decimal
    totnotlqtyleg2:decimal pckgind:5 pckgid:100 pckgtranspx:decimal pckgtranspxccy:3
    pckgtranspxnot:1 pckgtranssprd:decimal pckgtranssprdccy:3 pckgtranssprdnot:1
    fxdrtdaycntconvleg1:4 fxdrtdaycntconvleg2:4 fltrtdaycntconvleg1:4 fltrtdaycntconvleg2:4
    fixdtleg1:date fixdtleg2:date fltrtrstfreqprdleg1:4 fltrtrstfreqprdleg2:4
    fltrtrstfreqprdmultleg1:int fltrtrstfreqprdmultleg2:int othpmttyp othpmtamt othpmtccy othpmtdt
    othpmtpyr othpmtrecr fxdrtpmtfreqprdleg1:4 fxdrtpmtfreqprdleg2:4 fltrtpmtfreqprdleg1:4
    fltrtpmtfreqprdleg2:4 fxdrtpmtfreqprdmultleg1:int fxdrtpmtfreqprdmultleg2:int
    fltrtpmtfreqprdmultleg1:int fltrtpmtfreqprdmultleg2:int exchrt:decimal exchrtbasis:7
    fxdrtleg1:decimal fxdrtleg2:decimal postpxswapind:5 px pxccy pxnot:1 pxuom:4 sprdleg1 sprdleg2
    sprdccyleg1:3 sprdccyleg2:3 sprdnotleg1:1 sprdnotleg2:1 strkpx strkpxccyorccypr strkpxnot:1
    optpremamt optpremccy:3 optprempmtdt:date fstexerdt:date cdsidxatchpt:decimal
    cdsidxdetpt:decimal idxfactr:decimal embopttyp:4 fnlcontrstlmtdt:date stlmtccyleg1:3
    stlmtccyleg2:3 stlmtlocleg1:2 stlmtlocleg2:2 allocind:4 nonstdtrmind:5 blktrdelectind:5 effdt
    expdt exects:timestamp pltfid:4 prmbrkgtransind:5 priorusi:42 prioruti:52 usi:42 uti:52 jdx:4
    nextfltrefrstdtleg1:date nextfltrefrstdtleg2:date lastfltrefvalleg1:decimal
    lastfltrefvalleg2:decimal lastfltrefrstdtleg1:date lastfltrefrstdtleg2:date delta:decimal
    valuamt:decimal valuccy:3 valumthd:4 valuts:date initmarcollatportcd:52 varmarcollatportcd:52
    astcl ccyassocdundlyidxleg1:3 ccyassocdundlyidxleg2:3 dlvrtyp instrtyp notlschedtypleg1
    notlschedtypleg2 optsty opttyp rtnpxmthdorpyottrg snr sglmultccy stdcntrctspec undlridleg1
    undlridleg2 undlridsrcleg1 undlridsrcleg2 undlyastorundlycntrcttypleg1
    undlyastorundlycntrcttypleg2 undlyastcntrctsubtypleg1 undlyastcntrctsubtypleg2 undlycridxser:int
    undlycridxver:int undlyrtidxtnrprdleg1 undlyrtidxtnrprdleg2 undlyrtidxtnrprdmultleg1:int
    undlyrtidxtnrprdmultleg2:int prodnm:100 prodcd:30 prodcdtyp:20 optexerfreqprd:4
    optexerfreqprdmult:int optexerenddt:date physcommcntrctind:5 physdelvrrgnleg1:120
    physdelvrrgnleg2:120 pxidxrgnleg1:120 pxidxrgnleg2:120 physdelvrlocleg1 physdelvrlocleg2
    pxidxlocleg1:120 pxidxlocleg2:120 commswapcat:50 othcommswapcat:50 prodgrd trdtyp:150
    matdtundlr:date undlyastnm:150 commdescleg1:30 commdescleg2:30 undlridpx:50 othundlridpx:50
    futvalnotl:decimal fxfixsrc:30 numofaccrdays:int secastcl lrgnotlofffacswapind:5 sefordcmind:5
    sefordcmanonexecind:5 manclrind:5 sdmspindcp1:5 sdmspindcp2:5 rptdt:date upi:12 cp1idsrc:4
    clrmbridsrc:4 dsbastcl dsbinstrtyp dsblvl dsbprd dsbaddsubprd dsbbsprd dsbstdcntrctspec
    dsbdbtsnr dsbdlvrtyp dsbinstrisin dsbinstrlei dsbnotlccy dsbnotlsched dsboptexersty dsbopttyp
    dsbothaddsubprd dsbothbsprd dsbothlegrefrt dsbothlegrefrttrmunt dsbothlegrefrttrmval:int
    dsbothlegundlrchar dsbothnotlccy dsbothrefrt dsbothsubprd dsbothundlrchar dsbplcstlmnt dsbrefrt
    dsbrefrttrmunt dsbrefrttrmval:int dsbrtnpyottrg dsbstlmtccy dsbsubprd dsbundlrchar
    dsbundlyasttyp dsbundlycridxser dsbundlycridxver dsbundlyinstridx dsbundlyinstridxprp
    dsbundlyinstridxtrmunt dsbundlyinstridxtrmval:int dsbundlyinstrisin dsbundlyinstrlei
    dsbundlyinstrupi dsbundlyisstyp dsbvalumthdtrg dsblstuptdttm:timestamp dsbsts dsbstsrsn
    dsbupi:12 dsbcfidlvrtyp dsbcfioptstytyp dsbclstyp dsbshrtnm:35 dsbsglmultccy dsbundlynm
    dsbfthrgrpg dsbctgry dsbgrp dsboptstytyp
"""


@dataclass(frozen=True)
class Field:
    """A field with a 1-based position. It either has a `type` or is text truncated to `limit`."""

    position: int
    name: str
    type: FieldType | None
    limit: int | None


@dataclass(frozen=True)
class FilingFormat:
    """The fields and layout versions of a filing format.

    A layout is identified by its field count N and contains the first N fields. `layouts` maps each
    count to the positions that held a different field in that version and therefore load as null.
    """

    fields: tuple[Field, ...]
    layouts: Mapping[int, tuple[int, ...]]

    def named(self, field_names: Iterable[str] | None) -> list[Field]:
        """Return the named fields in the order given, or all fields for `None`."""
        by_name = {field.name: field for field in self.fields}
        return [
            by_name[name] for name in (by_name if field_names is None else field_names)
        ]

    def layouts_without(self, field: Field) -> list[int]:
        """Return the layouts that have a retired field at this field's position."""
        return [
            field_count
            for field_count, retired in self.layouts.items()
            if field.position in retired
        ]

    @property
    def typed_fields(self) -> list[Field]:
        """The fields that require type validation."""
        return [field for field in self.fields if field.type]

    @property
    def product_fields(self) -> list[Field]:
        """The product identifier `upi`, followed by the product attribute fields."""
        return self.named(["upi"]) + [
            f for f in self.fields if f.name.startswith("dsb")
        ]


def parse_fields(spec: str) -> tuple[Field, ...]:
    """Parse whitespace-separated `name:type`, `name:limit` or `name` (default text limit) entries."""
    fields = []
    for position, entry in enumerate(spec.split(), 1):
        name, _, type_or_limit = entry.partition(":")
        limit = (
            None
            if type_or_limit in _TYPES
            else int(type_or_limit or DEFAULT_TEXT_LIMIT)
        )
        fields.append(Field(position, name, _TYPES.get(type_or_limit), limit))
    return tuple(fields)


SWAP_FORMAT = FilingFormat(
    parse_fields(_SWAP_FIELDS), {216: (75, 76), 275: (), 278: ()}
)

SWAP_FIELD_METADATA_SQL = "SELECT * FROM (VALUES {}) AS fields(place, name, type, max_length)".format(
    ", ".join(
        f"({f.position}, '{f.name}', '{f.type.name if f.type else 'text'}', {f.limit or 'NULL'})"
        for f in SWAP_FORMAT.fields
    )
)

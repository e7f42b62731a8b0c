"""A minimal synthetic payments regime for tests, defined only by XSDs and settings."""

from __future__ import annotations

from pathlib import Path

from regmill.schemas.catalog import SchemaRelease
from regmill.settings import RegimeSettings

SETTINGS = RegimeSettings("demo", "DEMO", "Pmt", "demo/landing/", "demo/processed/")


def build_xsd(body: str, namespace: str = "") -> str:
    namespace_attrs = (
        f' xmlns="{namespace}" targetNamespace="{namespace}"' if namespace else ""
    )
    return f'<s:schema xmlns:s="http://www.w3.org/2001/XMLSchema"{namespace_attrs}>{body}</s:schema>'


SCHEMA_FILES = {
    "master_xsd": build_xsd(
        """
        <s:element name="File"><s:complexType><s:sequence>
          <s:element name="Hdr" type="Open"/><s:element name="Body" type="Open"/>
        </s:sequence></s:complexType></s:element>
        <s:complexType name="Open"><s:sequence><s:any/></s:sequence></s:complexType>"""
    ),
    "header_xsd": build_xsd("""
        <s:element name="Msg"><s:complexType><s:sequence>
          <s:element name="Id" type="s:string"/>
          <s:element name="Sent" type="s:dateTime"/>
          <s:element name="Count" type="s:long"/>
          <s:element name="Line" type="s:string" maxOccurs="7"/>
          <s:element name="Prev"><s:complexType><s:sequence>
            <s:element name="Sent" type="s:dateTime"/>
          </s:sequence></s:complexType></s:element>
          <s:element name="Sig"><s:complexType><s:sequence><s:any/></s:sequence></s:complexType>
          </s:element>
        </s:sequence></s:complexType></s:element>"""),
    "payload_xsd": build_xsd(
        """
        <s:element name="Doc" type="Doc"/>
        <s:complexType name="Inner"><s:sequence>
          <s:element name="Pmt" type="s:string"/>
        </s:sequence></s:complexType>
        <s:complexType name="Doc"><s:sequence>
          <s:element name="Pmt" type="Payment" minOccurs="0" maxOccurs="unbounded"/>
        </s:sequence></s:complexType>
        <s:complexType name="Payment"><s:sequence>
          <s:element name="Id" type="Id"/>
          <s:element name="Amt" type="Money" minOccurs="0"/>
          <s:element name="On" type="s:date" minOccurs="0" maxOccurs="2"/>
          <s:element name="At" type="s:dateTime" minOccurs="0"/>
          <s:element name="No" type="s:int" minOccurs="0"/>
          <s:element name="By" minOccurs="0"><s:complexType><s:choice>
            <s:element name="Name" type="s:string"/><s:element name="Self" type="s:boolean"/>
          </s:choice></s:complexType></s:element>
          <s:element name="For" type="Inner" minOccurs="0"/>
        </s:sequence></s:complexType>
        <s:complexType name="Money"><s:simpleContent><s:extension base="Amount">
          <s:attribute name="Ccy" type="Ccy" use="required"/>
        </s:extension></s:simpleContent></s:complexType>
        <s:simpleType name="Amount"><s:restriction base="s:decimal">
          <s:totalDigits value="5"/><s:fractionDigits value="2"/><s:minExclusive value="0"/>
        </s:restriction></s:simpleType>
        <s:simpleType name="Ccy"><s:restriction base="s:string">
          <s:enumeration value="EUR"/><s:enumeration value="USD"/>
        </s:restriction></s:simpleType>
        <s:simpleType name="Id"><s:restriction base="s:string">
          <s:pattern value="[A-Z]$?[0-9]*"/><s:maxLength value="5"/>
        </s:restriction></s:simpleType>""",
        "urn:example:demo",
    ),
}
RELEASE = SchemaRelease("release 1 of demo", SETTINGS.row_tag, SCHEMA_FILES)


def build_submission(rows: str, header: str = "<Id>M1</Id>") -> str:
    return f"<File><Hdr><Msg>{header}</Msg></Hdr><Body><Doc>{rows}</Doc></Body></File>"


def build_payments_submission(*ids: str) -> str:
    return build_submission(
        "".join(f"<Pmt><Id>{payment_id}</Id></Pmt>" for payment_id in ids)
    )


def write_files(folder: Path, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def write_release(
    volume: Path, version: int, files: dict[str, str] = SCHEMA_FILES
) -> None:
    files_by_name = {kind.replace("_", "."): text for kind, text in files.items()}
    write_files(volume / "demo" / "schemas" / str(version), files_by_name)

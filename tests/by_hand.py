"""Naive Python reference implementations for results SQL can't express. Each takes ``in_dir``."""

from __future__ import annotations

import csv
import email
import email.policy
import hashlib
import io
from collections import defaultdict
from collections.abc import Iterable, Iterator

from tests.support import view


def report_mail_scan(in_dir: str) -> Iterator[tuple]:
    for mail_seq, content in view(in_dir, "SELECT mail_seq, content FROM inbox_mail"):
        for index, (content_type, filename, payload) in enumerate(
            _iter_mime_parts(content)
        ):
            size = None if payload is None else len(payload)
            digest = None if payload is None else hashlib.sha256(payload).hexdigest()
            yield mail_seq, index, content_type, filename, size, digest


def list_sync(in_dir: str) -> Iterator[tuple]:
    catalog = view(
        in_dir, "SELECT list_name, list_id FROM list_catalog ORDER BY catalog_pos DESC"
    )
    tiers = view(
        in_dir, "SELECT tier, list_name, list_id_override FROM tiers ORDER BY priority"
    )
    reports = _get_latest_reports(in_dir)
    assigned = set()
    for tier, list_name, override in tiers:
        members = _extract_member_addresses(reports[tier].values()) - assigned
        assigned |= members
        list_id = (override or "").strip() or dict(catalog)[list_name]
        yield from ((address, tier, list_name, list_id) for address in members)


def list_sync_metrics(in_dir: str) -> Iterator[tuple]:
    subjects = [
        text.lower()
        for (text,) in view(in_dir, "SELECT subject FROM inbox_mail")
        if text
    ]
    reports = _get_latest_reports(in_dir)
    assigned = set()
    for tier, subject in view(
        in_dir, "SELECT tier, subject FROM tiers ORDER BY priority"
    ):
        payloads = reports[tier].values()
        n_messages = sum(subject.lower() in text for text in subjects)
        n_staff = sum(
            address.endswith("@staff.example")
            for address in _extract_addresses(payloads)
        )
        members = _extract_member_addresses(payloads)
        n_bytes = sum(map(len, payloads))
        yield tier, n_messages, n_bytes, n_staff, len(members), len(
            members & assigned
        ), len(members - assigned)
        assigned |= members


def report_source_coverage(in_dir: str) -> Iterator[tuple]:
    source_rosters = defaultdict(set)
    for branch, tier, address in view(
        in_dir, "SELECT branch_id, tier, email FROM source_rosters"
    ):
        source_rosters[branch, tier].add(address)
    branches = view(
        in_dir, "SELECT branch_id FROM accounts UNION SELECT branch_id FROM inbox_mail"
    )
    for tier, payloads in _get_latest_reports(in_dir).items():
        for (branch,) in branches:
            expected = source_rosters[branch, tier]
            reported = _extract_member_addresses([payloads.get(branch, b"")])
            yield branch, tier, len(expected), len(reported), len(
                expected - reported
            ), len(reported - expected)


def linked_account_groups(in_dir: str) -> Iterator[tuple]:
    accounts = [
        account for (account,) in view(in_dir, "SELECT account_id FROM accounts")
    ]
    tiers = defaultdict(list)
    for account, priority, tier in view(
        in_dir,
        """SELECT account_id, priority, tier
        FROM accounts JOIN tier_codes USING (code_id) JOIN tiers USING (tier)
        WHERE status_id = 1""",
    ):
        tiers[account].append((priority, tier))
    for component in groups(
        accounts, view(in_dir, "SELECT account_id, email FROM account_addresses")
    ):
        _, top_tier = min(
            (tier for account in component for tier in tiers[account]),
            default=(0, None),
        )
        yield from (
            (account, min(component), len(component), top_tier) for account in component
        )


def malicious_campaigns(in_dir: str) -> Iterator[tuple]:
    verdicts, edges, is_member = defaultdict(list), set(), {}
    for sender, hosts, is_malicious, tier in view(
        in_dir,
        "SELECT sender, link_hosts, is_malicious, tier FROM inbound_mail WHERE sender <> ''",
    ):
        distinct_hosts = {
            host.strip().lower() for host in hosts or [] if host and host.strip()
        }
        for host in distinct_hosts:
            verdicts[host].append(is_malicious)
        if is_malicious:
            is_member[sender] = tier is not None
            edges |= {(sender, host) for host in distinct_hosts}
    malicious_hosts = {
        host for host, flags in verdicts.items() if sum(flags) > len(flags) / 2
    }
    for component in groups(
        is_member, [edge for edge in edges if edge[1] in malicious_hosts]
    ):
        yield from (
            (sender, min(component), len(component), is_member[sender])
            for sender in component
        )


def groups(nodes: Iterable, edges: Iterable[tuple]) -> Iterator[set]:
    """Yield connected components by BFS. Edges are ``(node, key)``; a shared key connects nodes."""
    keys_by_node = defaultdict(set)
    nodes_by_key = defaultdict(set)
    for node, key in edges:
        keys_by_node[node].add(key)
        nodes_by_key[key].add(node)
    unvisited = set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier_keys = set().union(*(keys_by_node[node] for node in frontier))
            frontier = (
                set().union(*(nodes_by_key[key] for key in frontier_keys)) - component
            )
        unvisited -= component
        yield component


def _iter_mime_parts(content: bytes) -> Iterator[tuple]:
    for part in email.message_from_bytes(content, policy=email.policy.default).walk():
        yield part.get_content_type(), part.get_filename(), part.get_payload(
            decode=True
        )


def _get_latest_reports(in_dir: str) -> dict[str, dict[int, bytes]]:
    """Return the latest email's CSV for each tier and branch, or empty bytes if it has no CSV."""
    reports = {tier: {} for (tier,) in view(in_dir, "SELECT tier FROM tiers")}
    for tier, branch, content in view(
        in_dir,
        """SELECT tier, branch_id, arg_max(content, mail_seq)
        FROM inbox_mail m JOIN tiers t ON contains(lower(m.subject), lower(t.subject))
        GROUP BY ALL""",
    ):
        csv_payloads = (
            payload
            for content_type, filename, payload in _iter_mime_parts(content)
            if content_type == "text/csv" or str(filename)[-4:].lower() == ".csv"
        )
        reports[tier][branch] = next(csv_payloads, b"")
    return reports


def _extract_addresses(payloads: Iterable[bytes]) -> list[str]:
    files = (
        io.StringIO(payload.decode("utf-8-sig"), newline="") for payload in payloads
    )
    cells = (record[0] for file in files for record in csv.reader(file) if record)
    return [cell.strip().lower() for cell in cells if "@" in cell]


def _extract_member_addresses(payloads: Iterable[bytes]) -> set[str]:
    return {
        address
        for address in _extract_addresses(payloads)
        if not address.endswith("@staff.example")
    }

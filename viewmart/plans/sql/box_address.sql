-- Shared expression: mac without separators and in upper case.
translate(mac, 'abcdefghijklmnopqrstuvwxyz:-', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
